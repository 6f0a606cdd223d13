"""Property-based tests for the numerical functions that tasks apply to batches."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from coatcast.functions.calls import (
    to_call_matrix,
    decode_dosages,
    dosage_array,
    impute_with_mode,
    packed_array,
)
from coatcast.functions.distributions import (
    hardy_weinberg_exact_p,
    normal_two_sided_p,
    student_t_two_sided_p,
)
from coatcast.functions.pgen_records import decode_records, encode_records
from coatcast.functions.regression import run_linear_tests, run_logistic_tests
from tests import brute_force
from tests.support import assert_same_rows

deterministic_settings = settings(derandomize=True, deadline=None, database=None)
dosage_lists = st.lists(
    st.lists(st.sampled_from([0, 1, 2, None, 3, -1]), max_size=11),
    min_size=1,
    max_size=5,
)
genotype_counts = st.tuples(*[st.one_of(st.integers(0, 3), st.integers(0, 900))] * 3)


def fit(controls: tuple, cases: tuple) -> dict:
    return pa.table(
        run_logistic_tests(
            *(np.array(counts, float)[:, None] for counts in (controls, cases))
        )
    ).to_pylist()[0]


@deterministic_settings
@given(dosage_lists)
def test_packing_preserves_calls_and_lengths(dosage_rows):
    sliced = pa.array([[1], *dosage_rows], pa.list_(pa.int8()))[1:]
    packed = packed_array(*decode_dosages(sliced))
    expected = [
        [dosage if dosage in (0, 1, 2) else None for dosage in row]
        for row in dosage_rows
    ]
    assert dosage_array(*decode_dosages(packed)).to_pylist() == expected
    assert dosage_array(*decode_dosages(packed[1:])).to_pylist() == expected[1:]


def test_out_of_range_slots_are_missing_and_mode_ties_impute_smaller_dosage():
    calls = to_call_matrix(
        pa.array([[2, 1], [None]], pa.list_(pa.int8())), np.array([-1, 1, 0, 2])
    )
    assert calls.tolist() == [[3, 1, 2, 3], [3, 3, 3, 3]]
    assert impute_with_mode(calls)[0].tolist() == [[1, 1, 2, 1], [0, 0, 0, 0]]


@deterministic_settings
@given(st.lists(genotype_counts, min_size=1, max_size=4))
@example([(700, 0, 700), (0, 0, 0), (0, 5, 0)])
def test_hwe_p_value_is_exact_and_invariant_to_allele_swap(counts):
    expected = [brute_force.hwe_p_value(*variant_counts) for variant_counts in counts]
    assert hardy_weinberg_exact_p(np.array(counts)) == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert hardy_weinberg_exact_p(np.array(counts)[:, ::-1]) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


@deterministic_settings
@given(genotype_counts, genotype_counts)
@example((50, 20, 5), (30, 0, 0))
@example((900, 5, 0), (0, 0, 1))
@example((900, 300, 1), (1, 0, 0))
def test_logistic_fit_finds_global_maximum_and_allele_swap_inverts_odds_ratio(
    controls, cases
):
    observations = [(dosage, 0) for dosage in range(3) for _ in range(controls[dosage])]
    observations += [(dosage, 1) for dosage in range(3) for _ in range(cases[dosage])]
    expected = brute_force.logistic_test(observations)
    actual = fit(controls, cases)
    assert_same_rows([{"obs_ct": len(observations)} | actual], [expected], 1e-6)
    if actual["fit"] != "none":
        assert_same_rows(
            [fit(controls[::-1], cases[::-1])],
            [actual | {"odds_ratio": 1 / actual["odds_ratio"]}],
            1e-6,
        )


@deterministic_settings
@given(st.floats(-45, 45), st.sampled_from([1, 2, 3, 10, 1248, 20_000]))
def test_student_t_p_value_matches_integrated_density(t, degrees_of_freedom):
    actual = student_t_two_sided_p(
        np.array([t]), np.array([float(degrees_of_freedom)])
    )[0]
    assert math.isclose(
        actual, brute_force.student_t_p_value(t, degrees_of_freedom), rel_tol=1e-8
    )


def test_normal_p_value_matches_erfc_down_to_minimum_p():
    z = np.append(np.linspace(-40, 40, 8001), np.inf)
    expected = [max(math.erfc(abs(value) / math.sqrt(2)), 1e-300) for value in z]
    assert np.allclose(normal_two_sided_p(z), expected, rtol=1e-12, atol=0)


def test_raises_when_iteration_limit_is_reached(monkeypatch):
    monkeypatch.setattr("coatcast.functions.regression._MAX_ITERATIONS", 2)
    monkeypatch.setattr("coatcast.functions.distributions._FRACTION_TERMS", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit((30, 20, 5), (5, 20, 30))
    with pytest.raises(ArithmeticError, match="did not converge"):
        student_t_two_sided_p(np.array([2.0]), np.array([50.0]))


def test_perfect_linear_fit_returns_null_statistics():
    counts = np.array([[2.0], [3.0], [1.0]])
    heights = np.array([[10.1], [20.2], [30.3]])
    result = pa.table(
        run_linear_tests(counts, counts * heights, counts * heights**2)
    ).to_pylist()
    assert result == [{"obs_ct": 6, "beta": None, "se": None, "p": None}]


@deterministic_settings
@given(
    st.sampled_from([0, 1, 7, 255, 256, 1250, 70_000]),
    st.tuples(*[st.sampled_from([1e-4, 0.02, 1])] * 4),
)
def test_compressed_records_round_trip(dog_count, weights):
    calls = (
        np.random.default_rng(0)
        .choice(4, dog_count, p=np.array(weights) / sum(weights))
        .astype(np.uint8)
    )
    (record_type,), (record,) = (
        column.tolist() for column in encode_records(calls[None])
    )
    assert record_type != 5 and len(record) <= dog_count // 4 + 3
    encoded = pa.array(
        [{"kind": record_type, "record": record, "base_kind": record_type, "base": b""}]
    )
    assert [column.tolist() for column in decode_records(encoded, dog_count)] == [
        [calls.tolist()],
        [True],
    ]
