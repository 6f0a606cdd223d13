"""Join and partitioning helpers for large tables and skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, ceil, count, expr, lit
from pyspark.sql.types import AtomicType, BinaryType, StringType

from coatcast.limits import BROADCAST_BYTES, GROUP_ROWS
from coatcast.operators.checkpoints import checkpoint_and_sum

# Target partition size for narrow rows, as a multiple of the maximum group size (GROUP_ROWS).
_GROUPS_PER_PARTITION = 8


def with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is small enough, otherwise a sort-merge join."""
    checkpointed, can_broadcast = _checkpoint_and_check_size(df)
    return broadcast(checkpointed) if can_broadcast else checkpointed.hint("merge")


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    A small lookup table is broadcast. Otherwise rows with skewed keys are salted by ``spread_by``
    and the matching lookup rows are replicated for every salt value.
    """
    checkpointed, can_broadcast = _checkpoint_and_check_size(lookup)
    if can_broadcast:
        return df.join(broadcast(checkpointed), list(keys), how)
    skewed = find_skewed_groups(df, keys, GROUP_ROWS.of(df.sparkSession))
    salted = (
        with_shard_count(df, skewed, keys)
        .withColumn("shard", assign_shard(spread_by))
        .drop("shards")
    )
    replicated = (
        with_shard_count(checkpointed, skewed, keys)
        .withColumn("shard", explode_shards())
        .drop("shards")
    )
    return salted.join(replicated.hint("merge"), [*keys, "shard"], how).drop("shard")


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the groups exceeding ``max_rows`` and the number of ``shards`` each needs, or None if there are none."""
    shard_counts = df.groupBy(*keys).agg(
        ceil(count("*") / max_rows).cast("int").alias("shards")
    )
    skewed, n_skewed = checkpoint_and_sum(shard_counts.filter("shards > 1"))
    return with_join_hint(skewed) if n_skewed else None


def with_shard_count(
    df: DataFrame, skewed: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add each group's number of ``shards`` from :func:`find_skewed_groups`, defaulting to 1."""
    if skewed is None:
        return df.withColumn("shards", lit(1))
    return df.join(skewed, list(keys), "left").fillna({"shards": 1})


def assign_shard(spread_by: str) -> Column:
    """Assign a row to a shard of its group by hashing ``spread_by``, so task retries are deterministic."""
    return expr(f"int(pmod(xxhash64({spread_by}), shards))")


def explode_shards() -> Column:
    """Replicate a row across all shards of its group."""
    return expr("explode(sequence(0, shards - 1))")


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise coalesce into few tasks."""
    spark = df.sparkSession
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to the equivalent of ``n_rows`` narrow rows.

    Spark sizes partitions by compressed bytes, which underestimates the memory needed to sort such rows.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / (_GROUPS_PER_PARTITION * GROUP_ROWS.of(spark)))
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Apply :func:`repartition_for_compute` and group by the same keys in a single shuffle."""
    return repartition_for_compute(df, *keys).groupBy(*keys)


def repartition_by_bounded_range(
    df: DataFrame, n_rows: int, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``n_rows`` rows so that each partition fits in task memory and adjacent rows stay together.

    Small inputs are hash-partitioned by ``keys`` alone, so neighbours are never split across partitions.
    """
    n_partitions = math.ceil(n_rows / GROUP_ROWS.of(df.sparkSession))
    return (
        df.repartitionByRange(n_partitions, *keys, *order_by)
        if n_partitions > 1
        else df.repartition(*keys)
    )


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``df`` and whether its estimated size is within the broadcast threshold."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"ifnull(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"2 * ifnull(octet_length(to_json({field.name})), 0)")
    checkpointed, size_bytes = checkpoint_and_sum(df, expr(" + ".join(size_exprs)))
    return checkpointed, size_bytes <= BROADCAST_BYTES.of(df.sparkSession)
