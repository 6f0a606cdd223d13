"""Linkage disequilibrium (LD) pruning: keep a variant if and only if no higher-ranked linked variant is kept.

The greedy algorithm is sequential, but its dependencies are local, so Spark resolves it in a few passes:

1. Each tile lists the *competitors* of every unresolved variant (the ``rivals`` column): the
   higher-ranked unresolved variants linked to it.
2. Each task processes one genomic range in rank order, using only its own partition: a variant is
   pruned once a competitor is kept, and kept once all its competitors are pruned.
3. Variants that depend on another range stay unresolved (open) and enter the next pass with their neighbours.

Two limits avoid computing every correlation and emitting every pair for large groups of duplicate
variants. In a dense window, only the top-ranked *candidates* (the ``contender`` column) are compared
with all other variants, and each variant lists only its top competitors. A variant whose list may be
incomplete cannot be kept in that pass, and both limits grow with each pass, so the result is always exact.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, lit, size

from coatcast.functions.columns import floor_div
from coatcast.limits import MAX_LISTED_COMPETITORS, TILE_VARIANTS
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.frames import build_output_schema, union_all
from coatcast.operators.linkage import (
    SITE_COLUMNS,
    LinkageRule,
    VariantPairs,
    map_linked_pairs,
)
from coatcast.operators.partitioning import (
    find_skewed_groups,
    repartition_by_bounded_range,
    with_join_hint,
)
from coatcast.operators.ranking import with_rank

# Ascending sort expressions: highest minor allele frequency first, then lowest position.
MAF_RANKING = ("-maf", "pos")

# Number of listed competitors that count as one row when sizing range partitions.
_COMPETITORS_PER_ROW = 16

# Per-pass multiplier for the candidate and competitor limits, and a cap that is effectively unlimited.
_GROWTH_FACTOR = 4
_UNLIMITED = 1 << 30

_KEPT, _PRUNED, _OPEN = "kept", "pruned", "open"


def pruned_variants(
    variants: DataFrame,
    rules: Sequence[LinkageRule],
    ranking: Sequence[str] = MAF_RANKING,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row for each variant and ``rule`` (an index into ``rules``) under which it is pruned.

    Correlations are shared across rules. Ties in ``ranking`` go to the lower ``variant_no``, and
    variants that differ in ``scope`` are pruned independently. ``variants`` should be checkpointed.
    """
    rank_cols = {
        f"rank_{index}": expr(expression) for index, expression in enumerate(ranking)
    }
    # Bit i marks the variant as unresolved (open_mask) or pruned (pruned_mask) under rule i.
    masks = {
        "open_mask": lit((1 << len(rules)) - 1).cast("long"),
        "pruned_mask": lit(0).cast("long"),
    }
    area = floor_div("pos", max(1, *(rule.window for rule in rules))).alias("area")
    active = variants.withColumns(rank_cols | masks).select(
        *scope, *SITE_COLUMNS, area, *rank_cols, *masks
    )
    max_candidates, max_competitors = (
        limit.of(variants.sparkSession)
        for limit in (TILE_VARIANTS, MAX_LISTED_COMPETITORS)
    )
    pruned_dfs = []
    while True:
        marked = _mark_candidates(active, list(rank_cols), scope, max_candidates)
        conflicts = _find_competitors(
            marked, rules, list(rank_cols), scope, max_competitors
        )
        statuses, n_unresolved = checkpoint_and_sum(
            _resolve_conflicts(conflicts, list(rank_cols), scope), ~col("pruned")
        )
        pruned_dfs.append(
            statuses.filter("pruned").select(*scope, "variant_no", "chrom", "rule")
        )
        if not n_unresolved:
            return union_all(pruned_dfs)
        active = cut(
            _select_near_unresolved(active, statuses, len(rules), scope), columnar=True
        )
        max_candidates, max_competitors = (
            min(_GROWTH_FACTOR * limit, _UNLIMITED)
            for limit in (max_candidates, max_competitors)
        )


def with_kept_flag(
    variants: DataFrame,
    rule: LinkageRule = LinkageRule(),
    ranking: Sequence[str] = MAF_RANKING,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add a ``kept`` flag marking the variants retained after pruning with a single rule."""
    keys = [*scope, "variant_no"]
    pruned = pruned_variants(variants, [rule], ranking, scope).select(
        *keys, lit(False).alias("kept")
    )
    return variants.join(with_join_hint(pruned), keys, "left").fillna({"kept": True})


def link_pruned_to_kept(
    variants: DataFrame,
    rule: LinkageRule,
    carry: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Pair each pruned variant with its linked kept variants, whose columns are prefixed with ``kept_``.

    Kept variants are not linked to each other, so each pruned variant has few matches.
    """
    pruned_cols = [*scope, "variant_no", *carry]
    kept_cols = ["variant_no", *carry]

    def select_pruned_kept_pairs(tile: pa.Table, pairs: VariantPairs) -> pa.Table:
        is_kept = tile["kept"].to_numpy()
        is_mixed_pair = is_kept[pairs.a] != is_kept[pairs.b]
        a = pairs.a[is_mixed_pair]
        b = pairs.b[is_mixed_pair]
        pruned_indices = np.where(is_kept[a], b, a)
        kept_indices = np.where(is_kept[a], a, b)
        return pa.table(
            {name: tile[name].take(pruned_indices) for name in pruned_cols}
            | {f"kept_{name}": tile[name].take(kept_indices) for name in kept_cols}
            | {"r2": pairs.r2[is_mixed_pair], "distance": pairs.distance[is_mixed_pair]}
        )

    kept_fields = "".join(
        f"kept_{name} {dtype}, " for name, dtype in variants.select(*kept_cols).dtypes
    )
    schema = build_output_schema(
        variants, pruned_cols, kept_fields + "r2 double, distance bigint"
    )
    sites = variants.select(*scope, *SITE_COLUMNS, *carry, "kept")
    return map_linked_pairs(
        sites, rule, select_pruned_kept_pairs, schema, scope, focus="kept"
    )


def _mark_candidates(
    active: DataFrame, rank_cols: list[str], scope: Sequence[str], max_candidates: int
) -> DataFrame:
    """Set ``contender`` for kept variants and the top ``max_candidates`` unresolved ones per window-sized area."""
    area_keys = [*scope, "chrom", "area"]
    keys = [*scope, "variant_no"]
    unresolved = active.filter("open_mask != 0").select(
        *area_keys, *rank_cols, "variant_no"
    )
    skewed = find_skewed_groups(unresolved, area_keys, max_candidates)
    if skewed is None:
        return active.withColumn("contender", lit(True))
    deferred = with_rank(
        unresolved.join(skewed, area_keys), area_keys, [*rank_cols, "variant_no"]
    ).filter(col("place") > max_candidates)
    flags = deferred.select(*keys, lit(False).alias("contender"))
    return active.join(with_join_hint(flags), keys, "left").fillna({"contender": True})


def _find_competitors(
    active: DataFrame,
    rules: Sequence[LinkageRule],
    rank_cols: list[str],
    scope: Sequence[str],
    max_competitors: int,
) -> DataFrame:
    """List the top competitors (``rivals``) per unresolved variant, rule and tile. ``more`` flags a possibly
    incomplete list, and ``beaten`` flags a link to a higher-ranked variant kept in an earlier pass.
    """
    passthrough_cols = [*scope, "variant_no", "chrom", "pos", "area", *rank_cols]

    def list_competitors(tile: pa.Table, pairs: VariantPairs) -> pa.Table:
        n_rows = tile.num_rows
        variant_nos = tile["variant_no"].to_numpy()
        sort_indices = np.lexsort(
            [variant_nos, *(tile[name].to_numpy() for name in reversed(rank_cols))]
        )
        rank = sort_indices.argsort()
        better = np.minimum(rank[pairs.a], rank[pairs.b])
        worse = np.maximum(rank[pairs.a], rank[pairs.b])
        ranked = tile.select(
            [*passthrough_cols, "open_mask", "pruned_mask", "contender"]
        ).take(sort_indices)
        tables = []
        for index, rule in enumerate(rules):
            is_unresolved = (ranked["open_mask"].to_numpy() >> index & 1).astype(bool)
            is_kept = ~is_unresolved & (
                ranked["pruned_mask"].to_numpy() >> index & 1 == 0
            )
            is_linked = (pairs.distance <= rule.window) & (pairs.r2 > rule.max_r2)
            is_conflict = is_linked & is_unresolved[better] & is_unresolved[worse]
            variant_ranks, competitor_ranks = np.divmod(
                np.sort(worse[is_conflict] * n_rows + better[is_conflict]), n_rows
            )
            counts = np.bincount(variant_ranks, minlength=n_rows)
            within_limit = (
                np.arange(len(variant_ranks))
                - (counts.cumsum() - counts)[variant_ranks]
                < max_competitors
            )
            offsets = np.append(0, np.minimum(counts, max_competitors).cumsum()).astype(
                np.int32
            )
            conflict_cols = {
                "rule": np.full(n_rows, index, np.int32),
                "rivals": pa.ListArray.from_arrays(
                    offsets, variant_nos[sort_indices[competitor_ranks[within_limit]]]
                ),
                "more": (counts > max_competitors) | ~ranked["contender"].to_numpy(),
                "beaten": np.bincount(
                    worse[is_linked & is_kept[better]], minlength=n_rows
                )
                > 0,
            }
            tables.append(
                pa.table(
                    {name: ranked[name] for name in passthrough_cols} | conflict_cols
                ).filter(is_unresolved)
            )
        return pa.concat_tables(tables)

    schema = build_output_schema(
        active,
        passthrough_cols,
        "rule int, rivals array<bigint>, more boolean, beaten boolean",
    )
    widest_rule = LinkageRule(
        max(rule.window for rule in rules), min(rule.max_r2 for rule in rules)
    )
    return map_linked_pairs(
        active, widest_rule, list_competitors, schema, scope, focus="contender"
    )


def _resolve_conflicts(
    conflicts: DataFrame, rank_cols: list[str], scope: Sequence[str]
) -> DataFrame:
    """Return the variants not kept in this pass, with ``pruned`` set to false for those still unresolved."""
    group_cols = ["rule", *scope]
    output_cols = [*group_cols, "variant_no", "chrom", "area"]
    checkpointed, weight = checkpoint_and_sum(
        conflicts, size("rivals") + _COMPETITORS_PER_ROW
    )
    partitioned = repartition_by_bounded_range(
        checkpointed,
        weight // _COMPETITORS_PER_ROW,
        [*group_cols, "chrom"],
        ["pos", "variant_no"],
    )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        sort_keys = [
            (name, "ascending") for name in (*group_cols, *rank_cols, "variant_no")
        ]
        table = pa.Table.from_batches(batches).sort_by(sort_keys)
        row_indices, pruned_flags = _prune_greedily(table, group_cols)
        not_kept = table.select(output_cols).take(pa.array(row_indices, pa.int64()))
        yield from not_kept.append_column(
            "pruned", pa.array(pruned_flags, pa.bool_())
        ).to_batches()

    return partitioned.mapInArrow(
        resolve_partition,
        build_output_schema(checkpointed, output_cols, "pruned boolean"),
    )


def _prune_greedily(
    table: pa.Table, group_cols: list[str]
) -> tuple[list[int], list[bool]]:
    """Return a row index and a flag (True if pruned, False if unresolved) for each variant that is not kept."""
    group_keys = zip(*(table[name].to_pylist() for name in group_cols))
    columns = (
        table[name].to_numpy().tolist()
        for name in ("variant_no", "rivals", "more", "beaten")
    )
    row_indices, pruned_flags = [], []
    for _, group_rows in groupby(
        zip(group_keys, *columns, range(table.num_rows)), itemgetter(0)
    ):
        states = {}
        for variant_no, variant_rows in groupby(group_rows, itemgetter(1)):
            competitor_states = set()
            for (
                _,
                _,
                competitors,
                may_have_more,
                has_kept_competitor,
                row_index,
            ) in variant_rows:
                competitor_states.update(
                    states.get(competitor, _OPEN) for competitor in competitors.tolist()
                )
                if has_kept_competitor or may_have_more:
                    competitor_states.add(_KEPT if has_kept_competitor else _OPEN)
            if competitor_states <= {_PRUNED}:
                states[variant_no] = _KEPT
            else:
                states[variant_no] = _PRUNED if _KEPT in competitor_states else _OPEN
                row_indices.append(row_index)
                pruned_flags.append(_KEPT in competitor_states)
    return row_indices, pruned_flags


def _select_near_unresolved(
    active: DataFrame, statuses: DataFrame, n_rules: int, scope: Sequence[str]
) -> DataFrame:
    """Select the next pass's input: variants near an unresolved one, excluding those pruned under every rule."""
    adjacent_areas_expr = "explode(sequence(area - 1, area + 1)) AS area"
    areas = (
        statuses.filter("NOT pruned")
        .selectExpr(*scope, "chrom", adjacent_areas_expr)
        .distinct()
    )
    mask_updates = statuses.groupBy(*scope, "variant_no").agg(
        expr("bit_or(if(pruned, 0L, shiftleft(1L, rule)))").alias("now_open"),
        expr("bit_or(if(pruned, shiftleft(1L, rule), 0L))").alias("now_pruned"),
    )
    masks = {
        "open_mask": expr("ifnull(now_open, 0L)"),
        "pruned_mask": expr("pruned_mask | ifnull(now_pruned, 0L)"),
    }
    return (
        active.join(with_join_hint(areas), [*scope, "chrom", "area"], "left_semi")
        .join(mask_updates.hint("merge"), [*scope, "variant_no"], "left")
        .withColumns(masks)
        .filter(bit_count("pruned_mask") < n_rules)
        .select(*active.columns)
    )
