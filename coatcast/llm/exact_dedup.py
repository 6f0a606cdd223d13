"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes.

Texts are never shuffled. The first scan computes each text's length and prefix hash. The second
scan renormalises and fully hashes only the candidates that match another text on both.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from coatcast.llm.documents import deduplicate_by_group, row_key, whole_text
from coatcast.llm.screening import maybe_among, screened_out
from coatcast.operators.checkpoints import cut
from coatcast.operators.partitioning import skew_aware_join

PREFIX_BYTES = 1024

type Normaliser = Callable[[Column], Column]


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space. The pattern skips runs that are already a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = collapse_spaces,
    prefix_bytes: int = PREFIX_BYTES,
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carried`` expressions for each document.

    Texts of any length are duplicates if they are equal after ``normalise``; null text is treated as
    empty. The row with the smallest id in each group is kept, with null ids ordered last. Identical
    rows are ordinary duplicates: all are counted and at most one is kept. Other columns are ignored,
    and empty input gives empty output.
    """
    carried = carried or {}
    aliases = [f"carried_{i}" for i in range(len(carried))]
    extra_cols = [column.alias(name) for name, column in zip(aliases, carried.values())]
    signatures = _compute_signatures(docs, normalise, prefix_bytes, extra_cols)
    candidate_ids = _find_candidate_ids(signatures)
    unique_docs = screened_out(signatures, candidate_ids, "doc_id").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L", "true", *aliases
    )
    compared_docs = _compare_full_hashes(
        docs, candidate_ids, normalise, extra_cols
    ).selectExpr(
        "doc_id",
        "ifnull(first.key, key).doc_id",
        "ifnull(group_size, 1L)",
        "ifnull(first.row_no = row_no, true)",
        *aliases,
    )
    return unique_docs.union(compared_docs).toDF(
        "doc_id", "keep_id", "group_size", "kept", *carried
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = collapse_spaces,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all columns unchanged."""
    compared_docs = _compare_full_hashes(
        docs,
        _find_candidate_ids(_compute_signatures(docs, normalise, prefix_bytes)),
        normalise,
    )
    return deduplicate_by_group(
        docs,
        compared_docs.filter("group_size > 1").selectExpr("key", "first.key AS keeper"),
    )


def _compute_signatures(
    docs: DataFrame,
    normalise: Normaliser,
    prefix_bytes: int,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    text_bytes = normalise(whole_text()).cast("binary")
    signatures = docs.select(
        "doc_id",
        monotonically_increasing_id().alias("row_no"),
        length(text_bytes).alias("length"),
        xxhash64(substring(text_bytes, 1, prefix_bytes)).alias("prefix_hash"),
        *extra_cols,
    )
    return cut(signatures, columnar=True)


def _find_candidate_ids(signatures: DataFrame) -> DataFrame:
    """Return the ids of rows that share both their length and prefix hash with another row."""
    candidates = signatures
    for join_keys in (["length"], ["length", "prefix_hash"]):
        duplicate_keys = (
            candidates.groupBy(*join_keys).count().filter("count > 1").drop("count")
        )
        candidates = skew_aware_join(
            candidates, duplicate_keys, join_keys, spread_by="row_no", how="left_semi"
        )
    return cut(candidates.select("doc_id"), columnar=True)


def _compare_full_hashes(
    docs: DataFrame,
    candidate_ids: DataFrame,
    normalise: Normaliser,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Hash rows that may be in ``candidate_ids``, adding ``group_size`` and the ``first`` row for duplicate hashes."""
    candidates = maybe_among(
        docs.select("doc_id", "text", *extra_cols), candidate_ids, "doc_id"
    )
    digest = unhex(sha2(normalise(whole_text()), 256))
    digests = candidates.withColumns(
        {"key": row_key(), "row_no": monotonically_increasing_id(), "digest": digest}
    )
    digests = cut(digests.drop("text"), columnar=True)
    first_row = F.min(struct("key", "row_no"))
    groups = digests.groupBy("digest").agg(
        first_row.alias("first"), count("*").alias("group_size")
    )
    return skew_aware_join(
        digests,
        groups.filter("group_size > 1"),
        ["digest"],
        spread_by="row_no",
        how="left",
    )
