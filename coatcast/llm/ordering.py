"""Distributed prefix sums and range sharding for tables too large to sort in a single task."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)

from coatcast.llm.batches import ROW_BYTES
from coatcast.operators.checkpoints import collect_bounded, cut, checkpoint_and_sum
from coatcast.operators.partitioning import with_join_hint

# Tables up to this size use one shard. Above it, shard size grows with the cube root of the table size until it
# reaches its limit, so that more data mostly means more tasks rather than longer ones.
_SMALL_TABLE_BYTES = 1 << 20


def with_prefix_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **value_cols: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of each of ``value_cols``: its sum over the preceding rows in the group.

    Rows are range-partitioned, so a large group spans many tasks. Each partition computes its own
    running sum, offset by the totals of earlier partitions. Null is treated as an ordinary group key.
    ``rows`` is evaluated twice, because Spark samples it to choose the partition boundaries.
    """
    partitioned = rows.withColumns(value_cols).repartitionByRange(
        *group_cols, *order_by
    )
    partitioned = cut(
        partitioned.withColumn(
            "span", struct(*group_cols, spark_partition_id().alias("range_no"))
        ),
        columnar=True,
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    span_totals = partitioned.groupBy("span").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*(f"span.{name}" for name in group_cols)).orderBy(
        "span.range_no"
    )
    span_offsets = span_totals.select(
        "span",
        struct(
            *(sum_preceding(name, group_window).alias(name) for name in value_cols)
        ).alias("carry"),
    )
    span_window = Window.partitionBy("span").orderBy(*order_by)
    prefix_sums = {
        name: col("carry")[name] + sum_preceding(name, span_window)
        for name in value_cols
    }
    return (
        partitioned.join(with_join_hint(span_offsets), "span")
        .withColumns(prefix_sums)
        .drop("span", "carry")
    )


class IdRanges:
    """Partitions an integer id column into contiguous ranges of roughly equal size in bytes.

    Boundaries are deterministic: they depend only on the data, not on its partitioning or the cluster.
    Rows with the same id share a range, and null ids go to the last range.
    """

    def __init__(self, rows: DataFrame, id_name: str, size: Column, shard_bytes: int):
        """Compute boundaries from ``rows``. A range exceeds ``shard_bytes`` by at most the rows of its last id."""
        sizes = rows.select(
            col(id_name).cast("long").alias("id"),
            (size.cast("long") + ROW_BYTES).alias("size"),
        )
        sizes, total_bytes = checkpoint_and_sum(
            sizes.filter("id IS NOT NULL"), col("size"), columnar=True
        )
        target_bytes = min(
            shard_bytes, 1 + int(math.cbrt(total_bytes * _SMALL_TABLE_BYTES**2))
        )
        byte_offsets = with_prefix_sums(sizes, [], ["id"], before=col("size"))
        start_ids = (
            byte_offsets.groupBy(expr(f"before div {target_bytes}"))
            .agg(F.min("id").alias("id"))
            .select("id")
        )
        self._id_name = id_name
        self.starts = sorted(
            set(collect_bounded(start_ids, "shard boundaries")["id"].to_pylist())
        )
        self.count = max(len(self.starts), 1)

    def shard(self) -> Column:
        """Return each row's shard index, found by binary search over the ranges' start ids."""
        id_col = col(self._id_name)
        steps = lit([1 << power for power in reversed(range(self.count.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            return when(id_col >= self.first_id(index + step), index + step).otherwise(
                index
            )

        return when(id_col.isNull(), self.count - 1).otherwise(
            aggregate(steps, lit(0), advance)
        )

    def first_id(self, shard: Column) -> Column:
        return get(from_json(lit(json.dumps(self.starts)), "array<bigint>"), shard)

    def sort(self, rows: DataFrame, *tie_breakers: Column | str) -> DataFrame:
        """Add a ``shard`` column, repartition to one partition per shard, and sort each by id and ``tie_breakers``."""
        partitioned = rows.withColumn("shard", self.shard()).repartitionById(
            self.count, "shard"
        )
        return partitioned.sortWithinPartitions(
            asc_nulls_last(self._id_name), *tie_breakers
        )
