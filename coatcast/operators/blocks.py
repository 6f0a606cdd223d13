"""Find linkage blocks as the connected components of linked variants, using graph contraction.

Each tile labels its local components with their minimum variant number, so it emits one row per
variant regardless of the number of edges. When tiles assign different labels to a variant, those
labels are connected by edges. These edges form a much smaller graph, which is solved recursively.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size

from coatcast.operators.checkpoints import checkpoint_and_sum
from coatcast.operators.linkage import (
    SITE_COLUMNS,
    LinkageRule,
    VariantPairs,
    map_linked_pairs,
)
from coatcast.operators.partitioning import (
    repartition_by_bounded_range,
    skew_aware_join,
)

_MEMBER_SCHEMA = "variant_no bigint, block_id bigint, chrom string, pos bigint"


def find_linkage_blocks(
    variants: DataFrame, rule: LinkageRule = LinkageRule()
) -> DataFrame:
    """Return each variant with its block's id, size and position range. ``variants`` should be checkpointed."""

    def label_tile_components(tile: pa.Table, pairs: VariantPairs) -> pa.Table:
        variant_nos, node_indices = np.unique(
            tile["variant_no"].to_numpy(), return_inverse=True
        )
        roots = _label_components(
            node_indices[pairs.a], node_indices[pairs.b], len(variant_nos)
        )
        block_ids = pa.array(variant_nos[roots[node_indices]])
        return tile.select(["variant_no", "chrom", "pos"]).add_column(
            1, "block_id", block_ids
        )

    members = _merge_connected_blocks(
        map_linked_pairs(
            variants.select(*SITE_COLUMNS), rule, label_tile_components, _MEMBER_SCHEMA
        )
    )
    block_stats = members.groupBy("block_id").agg(
        count("*").alias("block_size"),
        F.min("pos").alias("start_pos"),
        F.max("pos").alias("end_pos"),
    )
    blocks = skew_aware_join(members, block_stats, ["block_id"], "variant_no")
    return blocks.select("variant_no", "block_id", "block_size", "start_pos", "end_pos")


def _merge_connected_blocks(members: DataFrame) -> DataFrame:
    """Return one row per variant with the minimum block id in its connected component."""
    assignments = members.groupBy("variant_no", "chrom").agg(
        F.min("pos").alias("pos"),
        F.min("block_id").alias("block_id"),
        collect_set("block_id").alias("names"),
    )
    assignments, edge_count = checkpoint_and_sum(assignments, size("names") - 1)
    if not edge_count:
        return assignments.drop("names")

    # Range-partition by genomic position, because the edges of a block lie close together.
    edges = assignments.selectExpr(
        "chrom", "pos", "block_id", "explode(array_remove(names, block_id)) AS other"
    )
    partitioned_edges = repartition_by_bounded_range(
        edges, edge_count, ["chrom"], ["pos", "other"]
    )
    id_mapping = _merge_connected_blocks(
        partitioned_edges.mapInArrow(_contract_bridges, _MEMBER_SCHEMA)
    )
    id_mapping = id_mapping.selectExpr(
        "variant_no AS block_id", "block_id AS merged_id"
    )
    remapped = skew_aware_join(
        assignments.drop("names"), id_mapping, ["block_id"], "variant_no", "left"
    )
    return remapped.selectExpr(
        "variant_no", "chrom", "pos", "ifnull(merged_id, block_id) AS block_id"
    )


def _contract_bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate(
        [edges["block_id"].to_numpy(), edges["other"].to_numpy()]
    )
    block_ids, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    roots = _label_components(*node_indices.reshape(2, -1), len(block_ids))
    sites = edges.take(first_indices % edges.num_rows)
    members = {
        "variant_no": block_ids,
        "block_id": block_ids[roots],
        "chrom": sites["chrom"],
        "pos": sites["pos"],
    }
    yield from pa.table(members).to_batches()


def _label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label nodes 0 to ``node_count - 1`` with their component's minimum node, given edges ``(src, dst)``."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
