"""Tests that rows with very large genotype arrays are converted in bounded memory."""

import numpy as np
import pytest

from coatcast.functions.calls import (
    MISSING,
    _make_sliced_encoder,
    _format_calls_as_csv,
    dosage_array,
    packed_array,
    unpack_dosages,
)
from tests.support import measure_peak_memory_mb

# Synthetic genotype calls for one dog.
CALLS = np.random.default_rng(1).integers(0, 4, (1, 300_001), np.uint8)


@pytest.mark.parametrize("encode", [_format_calls_as_csv, dosage_array, packed_array])
def test_batch_of_long_rows_is_decoded_in_bounded_memory(encode):
    batch = packed_array(CALLS).take([0] * 150)
    expected = encode(CALLS, np.array([CALLS.size]))
    chunks = _make_sliced_encoder(encode)(iter([batch]))
    matches, peak_mb = measure_peak_memory_mb(
        lambda: [
            chunk.slice(i, 1).equals(expected)
            for chunk in chunks
            for i in range(len(chunk))
        ]
    )
    assert matches == [True] * 150 and peak_mb < 20


def test_sliced_rows_stay_aligned_with_keys(spark):
    calls = np.vstack([np.roll(CALLS, -i) for i in range(20)])
    df = spark.createDataFrame(
        list(enumerate(packed_array(calls).to_pylist())), "no int, dosages binary"
    ).coalesce(1)
    actual = (
        df.withColumn("dosages", unpack_dosages("dosages"))
        .toArrow()
        .sort_by("no")["dosages"]
        .combine_chunks()
    )
    assert np.array_equal(actual.flatten().fill_null(MISSING), calls.ravel())
