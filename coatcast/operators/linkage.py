"""Compute linkage disequilibrium between variants that lie within a window of each other.

Pairs are generated without a self-join. Chromosomes are partitioned into cells, which are long where
variants are sparse and short where they are dense. Each cell also receives a copy of the next cell's
first window as overlap rows, flagged ``guest``. Oversized cells are split into shards, and each pair
of shards forms a tile. A task correlates one tile using matrix products and emits only what the
caller needs, so every nearby pair is processed exactly once and task size is bounded by tile size.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from coatcast.functions.calls import MISSING, to_call_matrix
from coatcast.functions.columns import floor_div
from coatcast.limits import TILE_VARIANTS
from coatcast.operators.partitioning import with_join_hint, repartition_and_group
from coatcast.settings import MAX_R2, WINDOW_BASES

SITE_COLUMNS = ("variant_no", "chrom", "pos", "dosages")

_WINDOWS_PER_CELL = 4
_CELLS_PER_REGION = 16
_VARIANTS_PER_CHUNK = 64


class LinkageRule(NamedTuple):
    """Variants are linked if they are at most ``window`` bases apart with r^2 above ``max_r2``."""

    window: int = WINDOW_BASES
    max_r2: float = MAX_R2


class VariantPairs(NamedTuple):
    """Variant pairs within a tile; ``a`` and ``b`` are row indices into the tile."""

    a: np.ndarray
    b: np.ndarray
    distance: np.ndarray
    n_both: np.ndarray
    r2: np.ndarray


def map_linked_pairs(
    variants: DataFrame,
    rule: LinkageRule,
    tile_func: Callable[[pa.Table, VariantPairs], pa.Table],
    schema: str,
    group_columns: Sequence[str] = (),
    focus: str = "true",
) -> DataFrame:
    """Apply ``tile_func`` to each tile and its linked pairs, and union the results.

    Only variants with equal values in ``group_columns`` are paired. Oversized cells skip pairs in
    which neither variant satisfies the SQL predicate ``focus``. ``variants`` is read twice, so it
    should be checkpointed.
    """
    shard_expr = """if(focus OR shards = 1, pmod(xxhash64(variant_no), focus_shards),
        focus_shards + pmod(xxhash64(variant_no), shards - focus_shards))"""
    tiled = (
        _assign_cells(
            variants.withColumn("focus", expr(focus)),
            rule.window,
            [*group_columns, "chrom"],
        )
        .selectExpr(
            "*",
            f"{shard_expr} AS shard",
            "explode(sequence(0, if(focus, shards, focus_shards) - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(shard, partner) AS low_shard",
            "greatest(shard, partner) AS high_shard",
        )
        .drop("shards", "focus_shards", "partner")
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("pos")
        return tile_func(
            tile,
            VariantPairs(*map(np.concatenate, zip(*_iter_linked_pairs(tile, rule)))),
        )

    tiles = repartition_and_group(
        tiled, *group_columns, "chrom", "cell", "low_shard", "high_shard"
    )
    return tiles.applyInArrow(correlate_tile, schema)


def find_linked_pairs(
    variants: DataFrame, rule: LinkageRule = LinkageRule()
) -> DataFrame:
    """Return one row per linked pair, with the lower ``variant_no`` first."""

    def build_pair_table(tile: pa.Table, pairs: VariantPairs) -> pa.Table:
        variant_nos = tile["variant_no"].to_numpy()[np.stack([pairs.a, pairs.b])]
        metrics = {"distance": pairs.distance, "n_both": pairs.n_both, "r2": pairs.r2}
        return pa.table(
            {"variant_a": variant_nos.min(axis=0), "variant_b": variant_nos.max(axis=0)}
            | metrics
        )

    schema = (
        "variant_a bigint, variant_b bigint, distance bigint, n_both bigint, r2 double"
    )
    return map_linked_pairs(
        variants.select(*SITE_COLUMNS), rule, build_pair_table, schema
    )


def linkage_by_distance(
    variants: DataFrame, rule: LinkageRule, bin_bases: int
) -> DataFrame:
    """Compute pair counts and mean r^2 per distance bin, over all nearby pairs with a defined r^2, linked or not."""

    def bin_pairs(_: pa.Table, pairs: VariantPairs) -> pa.Table:
        bins = pairs.distance // bin_bases
        counts = np.bincount(bins)
        nonempty_bins = np.flatnonzero(counts)
        return pa.table(
            {
                "distance_from": nonempty_bins * bin_bases,
                "n_pairs": counts[nonempty_bins],
                "n_linked": np.bincount(bins, pairs.r2 > rule.max_r2)[
                    nonempty_bins
                ].astype(np.int64),
                "r2_sum": np.bincount(bins, pairs.r2)[nonempty_bins].astype(float),
            }
        )

    all_pairs_rule = LinkageRule(rule.window, -1.0)
    schema = "distance_from bigint, n_pairs bigint, n_linked bigint, r2_sum double"
    return (
        map_linked_pairs(
            variants.select(*SITE_COLUMNS), all_pairs_rule, bin_pairs, schema
        )
        .groupBy("distance_from")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("n_linked").alias("n_linked"),
            (F.sum("r2_sum") / F.sum("n_pairs")).alias("mean_r2"),
        )
    )


def squared_correlation(
    left: np.ndarray,
    right: np.ndarray,
    dot_product: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of slots called on both sides, and r^2 over those slots (NaN where undefined).

    Pass ``np.inner`` as ``dot_product`` to compare all pairs of rows, or ``np.vecdot`` to compare
    corresponding rows. All sums are integer-valued, so comparisons at a threshold are exact.
    """
    (called_x, x, xx), (called_y, y, yy) = _dosage_powers(left), _dosage_powers(right)
    factors = (
        (called_x, called_y),
        (x, called_y),
        (called_x, y),
        (xx, called_y),
        (called_x, yy),
        (x, y),
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (
        dot_product(*pair).astype(float) for pair in factors
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        r2 = (n * sum_xy - sum_x * sum_y) ** 2 / (
            (n * sum_xx - sum_x**2) * (n * sum_yy - sum_y**2)
        )
    return n.astype(np.int64), r2


def _assign_cells(
    variants: DataFrame, window: int, group_columns: list[str]
) -> DataFrame:
    """Assign each variant a ``cell``, and copy it to the previous cell as a ``guest`` if within ``window`` of it.

    A region whose variants fit in one tile is merged into a single cell. Also adds ``shards``, the
    cell's shard count; the first ``focus_shards`` shards are for variants with ``focus`` set.
    """
    capacity = TILE_VARIANTS.of(variants.sparkSession)
    cell_bases = _WINDOWS_PER_CELL * max(window, 1)
    overlap_expr = f"explode(if(pmod(pos, {cell_bases}L) < {window}L, array(false, true), array(false))) AS guest"
    assigned = variants.selectExpr("*", overlap_expr).withColumn(
        "cell", floor_div("pos", cell_bases) - expr("int(guest)")
    )
    offset_in_region = f"pmod(cell, {_CELLS_PER_REGION})"
    region_window = Window.partitionBy(
        *group_columns, expr(f"cell - {offset_in_region}")
    )
    dense_cells = (
        assigned.groupBy(*group_columns, "cell")
        .agg(count("*").alias("n"), count_if("focus").alias("n_focus"))
        .withColumn("n_in_stretch", F.sum("n").over(region_window))
        .filter(f"n_in_stretch > {capacity}")
        .selectExpr(
            *group_columns,
            "cell",
            f"greatest(1, ceil(n_focus / {capacity})) AS focus_shards",
            f"if(n <= {capacity}, 1, focus_shards + ceil((n - n_focus) / {capacity})) AS shards",
        )
    )
    return (
        assigned.join(with_join_hint(dense_cells), [*group_columns, "cell"], "left")
        .filter(
            f"shards IS NOT NULL OR NOT guest OR {offset_in_region} = {_CELLS_PER_REGION - 1}"
        )
        .withColumn(
            "cell", expr(f"if(shards IS NULL, cell - {offset_in_region}, cell)")
        )
        .fillna(1, ["focus_shards", "shards"])
    )


def _dosage_powers(calls: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dosages raised to the powers 0, 1 and 2 (zero where missing), in a dtype that sums them exactly."""
    dtype = np.float32 if 4 * calls.shape[1] < 2**24 else np.float64
    is_called = calls != MISSING
    dosage = (calls * is_called).astype(dtype)
    return is_called.astype(dtype), dosage, dosage * dosage


def _iter_linked_pairs(tile: pa.Table, rule: LinkageRule) -> Iterator[VariantPairs]:
    """Yield linked pairs from a position-sorted tile, correlating each chunk with the variants in its window."""
    yield VariantPairs(*np.empty((4, 0), np.int64), np.empty(0))
    pos = tile["pos"].to_numpy()
    is_overlap = tile["guest"].to_numpy()
    shard = tile["shard"].to_numpy()
    calls = to_call_matrix(tile["dosages"])
    low_shard = tile["low_shard"][0].as_py()
    high_shard = tile["high_shard"][0].as_py()
    left = np.flatnonzero(shard == low_shard)
    right = np.flatnonzero(shard == high_shard)
    right_pos = pos[right]
    for start in range(0, len(left), _VARIANTS_PER_CHUNK):
        chunk = left[start : start + _VARIANTS_PER_CHUNK]
        window_start = (
            start + 1
            if low_shard == high_shard
            else right_pos.searchsorted(pos[chunk[0]] - rule.window)
        )
        neighbours = right[
            window_start : right_pos.searchsorted(pos[chunk[-1]] + rule.window, "right")
        ]
        n_both, r2 = squared_correlation(calls[chunk], calls[neighbours], np.inner)
        rows, columns = np.nonzero(r2 > rule.max_r2)
        a, b = chunk[rows], neighbours[columns]
        distance = np.abs(pos[a] - pos[b])
        mask = (
            (distance <= rule.window)
            & ~(is_overlap[a] & is_overlap[b])
            & ((a < b) | (low_shard != high_shard))
        )
        yield VariantPairs(
            a[mask],
            b[mask],
            distance[mask],
            n_both[rows, columns][mask],
            r2[rows, columns][mask],
        )
