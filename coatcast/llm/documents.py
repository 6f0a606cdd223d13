"""Shared helpers for corpus operators: text and word definitions, row keys and deduplication."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from coatcast.operators.checkpoints import checkpoint_and_sum
from coatcast.operators.partitioning import with_join_hint
from coatcast.session import apply_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read the ``<name>.parquet`` table from the ``source`` directory."""
    apply_defaults(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by ``doc_id``, nulls last. Rows that share a key are *duplicate rows*: they have
    the same id, text and ``extra_cols`` values.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        xxhash64(whole_text()).alias("text_hash"),
        *extra_cols,
    )


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_as_struct(
    docs: DataFrame, lookup_df: DataFrame, join_key: Column, how: str
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` (one row per ``key``) as a struct column; return the result and that column's name."""
    struct_col = make_temp_column_name()
    struct_df = lookup_df.select(struct("*").alias(struct_col))
    return (
        docs.join(with_join_hint(struct_df), join_key == col(struct_col)["key"], how),
        struct_col,
    )


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per duplicate group, leaving all columns unchanged.

    ``members`` lists every row in a group of two or more, with its ``key`` and the key to retain (``keeper``).
    """
    decisions = (
        members.groupBy("key", expr("key = keeper AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    decisions, duplicate_key_count = checkpoint_and_sum(decisions, col("stays"))
    unique_docs, _ = join_as_struct(
        docs, decisions.select("key"), row_key(), "left_anti"
    )
    if not duplicate_key_count:
        return unique_docs
    duplicate_docs, struct_col = join_as_struct(
        docs, decisions.filter("stays").select("key"), row_key(), "inner"
    )
    return unique_docs.union(
        duplicate_docs.dropDuplicates([struct_col]).drop(struct_col)
    )
