"""Exact ranks, top-N selection and latest rows per group, without shuffling a large group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    ifnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from coatcast.limits import GROUP_ROWS
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.partitioning import find_skewed_groups, with_join_hint

# Number of histogram bins per natural-log unit of a score.
_BINS_PER_LOG_UNIT = 256


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based rank within its group (``place``) and the ``group_size``.

    ``order_by`` lists ascending sort expressions that must leave no ties. A window function is used
    if every group fits in one task. Otherwise rows are range-partitioned and numbered within each
    partition, offset by the group's row count in the preceding partitions.
    """
    spark = df.sparkSession
    max_rows = GROUP_ROWS.of(spark)
    sort_keys = {
        f"sort_key_{index}": expr(expression)
        for index, expression in enumerate(order_by)
    }
    checkpointed, n_rows = checkpoint_and_sum(df.withColumns(sort_keys))
    group_window = Window.partitionBy(*group_cols)
    if (
        n_rows <= max_rows
        or find_skewed_groups(checkpointed, group_cols, max_rows) is None
    ):
        rank = row_number().over(group_window.orderBy(*sort_keys)).cast("long")
        return checkpointed.withColumns(
            {"place": rank, "group_size": count("*").over(group_window)}
        ).drop(*sort_keys)

    n_partitions = max(
        math.ceil(n_rows / max_rows), spark.sparkContext.defaultParallelism
    )
    numbered = cut(
        checkpointed.repartitionByRange(n_partitions, *group_cols, *sort_keys)
        .sortWithinPartitions(*group_cols, *sort_keys)
        .drop(*sort_keys)
        .withColumns(
            {"range_no": spark_partition_id(), "row_no": monotonically_increasing_id()}
        )
    )
    range_stats = numbered.groupBy(*group_cols, "range_no").agg(
        F.min("row_no").alias("first"), count("*").alias("n")
    )
    n_preceding = F.sum("n").over(group_window.orderBy("range_no")) - col("n")
    offsets = range_stats.select(
        *group_cols,
        "range_no",
        (n_preceding + 1 - col("first")).alias("shift"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    return (
        numbered.join(with_join_hint(offsets), [*group_cols, "range_no"])
        .withColumn("place", col("row_no") + col("shift"))
        .drop("range_no", "row_no", "shift")
    )


def with_top_n_flag(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], top_n: Column
) -> DataFrame:
    """Add an ``in_top`` flag for the first ``top_n`` rows of each group. ``top_n`` may reference ``group_size``.

    The first ``order_by`` expression must be numeric. A fine-grained histogram of it locates the bin
    containing the cutoff, and only that bin is sorted to find the exact cutoff key.
    """
    keys = [f"order_{index}" for index in range(len(order_by))]
    keyed = df.withColumns(
        {key: expr(expression) for key, expression in zip(keys, order_by)}
    )
    # Any non-decreasing function works. A log scale handles scores of any magnitude.
    bin_expr = f"signum({keys[0]}) * floor({_BINS_PER_LOG_UNIT} * log1p(least(abs({keys[0]}), 1e100) * 1e20))"
    checkpointed = cut(
        keyed.withColumn("bin", expr(bin_expr).cast("long")), columnar=True
    )
    group_window = Window.partitionBy(*group_cols)
    bins = (
        checkpointed.groupBy(*group_cols, "bin")
        .agg(count("*").alias("n"))
        .withColumn("group_size", F.sum("n").over(group_window))
    )
    bin_quotas = bins.withColumn(
        "wanted", top_n - F.sum("n").over(group_window.orderBy("bin")) + col("n")
    )
    cutoff_bins = with_join_hint(
        bin_quotas.filter("wanted BETWEEN 1 AND n").select(*group_cols, "bin", "wanted")
    )
    ranked = with_rank(
        checkpointed.select(*group_cols, "bin", *keys).join(
            cutoff_bins, [*group_cols, "bin"]
        ),
        group_cols,
        keys,
    )
    cutoff_keys = with_join_hint(
        ranked.filter("place = wanted").select(
            *group_cols, struct(*keys).alias("last_key")
        )
    )
    in_top = ifnull(struct(*keys) <= col("last_key"), lit(True))
    return checkpointed.join(cutoff_keys, list(group_cols), "left").select(
        *df.columns, in_top.alias("in_top")
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return each group's first ``top_n`` rows with their rank (``place``). Spark limits them before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= top_n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Map-side aggregation avoids skew from hot keys."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)
