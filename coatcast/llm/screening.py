"""Prefilter wide or large DataFrames before a shuffle, using a fixed-size bitmap (a single-hash Bloom filter)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap, which bounds the broadcast size regardless of key count.
FILTER_WORDS = 1 << 21


def maybe_among(
    rows: DataFrame, wanted: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return all ``rows`` whose ``key`` occurs in ``wanted``, plus some false positives.

    The false positive rate is below the number of wanted keys divided by the number of bits. A saturated
    filter costs time but never produces false negatives. Null is treated like any other key.
    """
    return _prefilter_by_bitmap(rows, wanted, key, words, "left_semi")


def screened_out(
    rows: DataFrame, wanted: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly the ``rows`` that :func:`maybe_among` filters out."""
    return _prefilter_by_bitmap(rows, wanted, key, words, "left_anti")


def _prefilter_by_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str, words: int, join_type: str
) -> DataFrame:
    word_index = pmod(shiftrightunsigned(xxhash64(key), 6), lit(words))
    bit_mask: Column = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = wanted.groupBy(word_index.alias("filter_word_no")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    is_set = (word_index == col("filter_word_no")) & (
        col("filter_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(broadcast(bitmap), is_set, join_type)
