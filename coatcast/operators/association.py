"""Single-variant association tests against traits. None of these operations shuffle the genotypes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from coatcast.functions.calls import slice_by_call_count, to_call_matrix
from coatcast.functions.regression import run_linear_tests, run_logistic_tests
from coatcast.operators.cohort import Cohort
from coatcast.operators.frames import build_output_schema

LABEL_NAMES = ("control", "case")
CELL_COLUMNS = tuple(
    f"{label}_{dosage}" for label in LABEL_NAMES for dosage in range(3)
)

_MAX_CELLS_PER_BATCH = 1 << 18

_LOGISTIC_FIELDS = "fit string, odds_ratio double, se double, p double"


def compute_dosage_counts(variants: DataFrame, cohort: Cohort) -> DataFrame:
    """Replace ``dosages`` with a label-by-dosage contingency table: ``control_0`` to ``case_2``, plus
    a ``_missing`` call count for each label.

    Returns one row per variant and cohort trait. If the input has a ``trait`` column, each variant
    is counted only for its own trait.
    """
    return _build_contingency_tables(variants, cohort, tested=False)


def with_logistic_test(counts: DataFrame) -> DataFrame:
    """Add ``obs_ct``, ``fit``, ``odds_ratio``, ``se`` and ``p`` to label-by-dosage contingency tables."""

    @arrow_udf(_LOGISTIC_FIELDS)
    def logistic_test(*cells: pa.Array) -> pa.Array:
        table = np.stack([cell.to_numpy() for cell in cells]).astype(float)
        return pa.record_batch(
            run_logistic_tests(table[:3], table[3:])
        ).to_struct_array()

    # Marked non-deterministic only so that a filter on the p-value does not evaluate the UDF twice.
    results = counts.withColumn(
        "test", logistic_test.asNondeterministic()(*CELL_COLUMNS)
    )
    return results.selectExpr(
        *counts.columns, f"{' + '.join(CELL_COLUMNS)} AS obs_ct", "test.*"
    )


def logistic_association(variants: DataFrame, cohort: Cohort) -> DataFrame:
    """Regress each trait's label on each variant's dosage, excluding dogs missing either value."""
    return _build_contingency_tables(variants, cohort, tested=True)


def linear_association(variants: DataFrame, cohort: Cohort) -> DataFrame:
    """Regress each trait's ``value`` on each variant's dosage in a single scan.

    Returns ``obs_ct``, ``beta``, ``se`` and ``p`` per variant and trait.
    """
    passthrough_cols = [name for name in variants.columns if name != "dosages"]

    def run_regressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            calls = to_call_matrix(batch["dosages"])
            powers = np.zeros((calls.shape[1], 3 * len(cohort.value)))
            for trait_idx, dogs in enumerate(cohort.value.values()):
                centred = dogs.value - (np.median(dogs.value) if len(dogs) else 0)
                for power in range(3):
                    powers[:, 3 * trait_idx + power] = _sum_by_slot(
                        dogs.slot, calls.shape[1], centred**power
                    )
            sums = np.moveaxis(_sum_by_dosage(calls, powers), 2, 0)
            for trait_idx, trait in enumerate(cohort.value):
                columns = {name: batch[name] for name in passthrough_cols} | {
                    "trait": pa.repeat(trait, len(batch))
                }
                yield pa.record_batch(
                    columns | run_linear_tests(*sums[3 * trait_idx : 3 * trait_idx + 3])
                )

    added_fields = "trait string, obs_ct bigint, beta double, se double, p double"
    return variants.mapInArrow(
        run_regressions, build_output_schema(variants, passthrough_cols, added_fields)
    )


def _build_contingency_tables(
    variants: DataFrame, cohort: Cohort, tested: bool
) -> DataFrame:
    """Build the contingency tables described in :func:`compute_dosage_counts`.

    If ``tested`` is true, the logistic tests run in the same UDF, so each task needs only one Python worker.
    """
    has_trait = "trait" in variants.columns
    passthrough_cols = [
        name for name in variants.columns if name not in ("dosages", "trait")
    ]
    cell_names = [
        f"{label}_{level}" for label in LABEL_NAMES for level in (0, 1, 2, "missing")
    ]

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = pa.array(list(cohort.value), pa.string())
        groups = [
            dogs.slot[dogs.label == label]
            for dogs in cohort.value.values()
            for label in (0, 1)
        ]
        group_sizes = np.array([len(slots) for slots in groups], np.int64)
        for batch in _split_batches(batches):
            calls = to_call_matrix(batch["dosages"])
            membership = np.zeros((calls.shape[1], len(groups)), np.float32)
            for column, slots in enumerate(groups):
                membership[:, column] = _sum_by_slot(slots, calls.shape[1])
            counts = _sum_by_dosage(calls, membership).astype(np.int64)
            counts = np.concatenate([counts, [group_sizes - counts.sum(axis=0)]])
            if has_trait:
                row_trait_idx = (
                    pc.index_in(batch["trait"], traits).fill_null(-1).to_numpy()
                )
                rows, trait_idx = (
                    np.flatnonzero(row_trait_idx >= 0),
                    row_trait_idx[row_trait_idx >= 0],
                )
            else:
                rows, trait_idx = np.indices((len(calls), len(traits))).reshape(2, -1)
            cells = [
                cell
                for label in (0, 1)
                for cell in counts[:, rows, 2 * trait_idx + label]
            ]
            arrays = [
                *(batch[name].take(rows) for name in passthrough_cols),
                traits.take(trait_idx),
                *cells,
            ]
            columns = dict(zip([*passthrough_cols, "trait", *cell_names], arrays))
            if tested:
                table = np.stack([columns[name] for name in CELL_COLUMNS])
                columns |= {"obs_ct": table.sum(axis=0)} | run_logistic_tests(
                    *np.split(table.astype(float), 2)
                )
            yield pa.record_batch(columns)

    added_fields = ", ".join(
        ["trait string", *(f"{name} bigint" for name in cell_names)]
    )
    if tested:
        added_fields += f", obs_ct bigint, {_LOGISTIC_FIELDS}"
    return variants.mapInArrow(
        count_by_label, build_output_schema(variants, passthrough_cols, added_fields)
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_call_count(batch["dosages"])
    )


def _sum_by_slot(
    slots: np.ndarray, n_slots: int, values: np.ndarray | None = None
) -> np.ndarray:
    in_bounds = (slots >= 0) & (slots < n_slots)
    return np.bincount(
        slots[in_bounds], None if values is None else values[in_bounds], n_slots
    )


def _sum_by_dosage(calls: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum ``weights`` over the slots with each dosage. The result is indexed by dosage, variant and weight column."""
    sums = np.empty((3, len(calls), weights.shape[1]), weights.dtype)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(1, calls.shape[1]))
    for start in range(0, len(calls), batch_size):
        rows = slice(start, start + batch_size)
        for dosage in range(3):
            sums[dosage, rows] = (calls[rows] == dosage).astype(weights.dtype) @ weights
    return sums
