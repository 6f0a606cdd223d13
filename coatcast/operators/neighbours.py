"""Compute each variant's neighbour count and nearest-neighbour distance without a pairwise self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
)

from coatcast.functions.columns import floor_div
from coatcast.operators.checkpoints import cut
from coatcast.operators.frames import union_all
from coatcast.operators.partitioning import skew_aware_join

# Search spans of 2^21 bases, then 2^42, then the whole chromosome. Only the first and last site of each
# span move on to the next level, so window partitions stay bounded regardless of chromosome length.
_SPAN_BITS = (21, 42)


def with_neighbours(variants: DataFrame, window: int) -> DataFrame:
    """Add ``n_neighbours`` within ``window`` bases and the ``nearest_distance`` on the chromosome."""
    sites = cut(variants.groupBy("chrom", "pos").agg(count("*").alias("n")))
    site_stats = (
        _count_neighbours_in_window(sites, window)
        .unionByName(_compute_nearest_distances(sites), allowMissingColumns=True)
        .groupBy("chrom", "pos")
        .agg(
            F.max("n_neighbours").alias("n_neighbours"),
            F.min("gap").alias("nearest_distance"),
        )
    )
    return skew_aware_join(variants, site_stats, ["chrom", "pos"], "variant_no")


def _count_neighbours_in_window(sites: DataFrame, window: int) -> DataFrame:
    """Count each site's neighbours using running sums over buckets of ``window`` bases.

    A site's window covers its own bucket, the previous bucket from the site's offset onwards, and
    the next bucket up to that offset. A bucket has at most ``window`` distinct sites.
    """
    replicated = sites.withColumn("shift", explode(lit([-1, 0, 1]))).withColumn(
        "bucket", floor_div("pos", window) + col("shift")
    )
    running_window = Window.partitionBy("chrom", "bucket").orderBy(
        pmod("pos", lit(window)), "shift"
    )
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_in_range = expr("sum(if(shift >= 0, n, 0))").over(bucket_window) - expr(
        "sum(shift * n)"
    ).over(running_window)
    return (
        replicated.withColumn("n_neighbours", n_in_range - 1)
        .filter("shift = 0")
        .selectExpr("chrom", "pos", "n_neighbours", "if(n > 1, 0L, NULL) AS gap")
    )


def _compute_nearest_distances(sites: DataFrame) -> DataFrame:
    """Return each site's distance to the nearest other site."""
    pending = sites.selectExpr("chrom", "pos", "bigint(NULL) AS gap")
    resolved = []
    for bits in (*_SPAN_BITS, None):
        partition_cols = (
            ["chrom"] if bits is None else ["chrom", shiftright("pos", bits)]
        )
        span_window = Window.partitionBy(*partition_cols).orderBy("pos")
        distances = pending.withColumns(
            {
                "before": lag("pos").over(span_window),
                "after": lead("pos").over(span_window),
            }
        ).selectExpr(
            "chrom",
            "pos",
            "least(gap, pos - before, after - pos) AS gap",
            "before IS NULL OR after IS NULL AS at_end",
        )
        if bits == _SPAN_BITS[0]:
            distances = cut(distances)
        resolved.append(distances if bits is None else distances.filter("NOT at_end"))
        pending = distances.filter("at_end")
    return union_all(resolved).drop("at_end")
