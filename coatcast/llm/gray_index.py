"""Exact Hamming distance self-join of 64-bit fingerprints, using a tree index in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits. Consecutive fingerprints are
therefore grouped into a *node*, summarised by their bitwise AND (``always``) and OR (``ever``), and
consecutive nodes are grouped into parents. A bit that is always set in one node and never in another
differs for every pair of their members. Counting these bits gives a lower bound on the distance that
tightens at each level, and a node pair is pruned as soon as the bound exceeds the threshold.

Spark joins traverse the upper levels down to *tiles* of bounded size, and a task traverses the
remaining levels for each tile pair. Skewed data produces more tiles rather than larger ones.

A single sort order would leave too many candidate pairs per tile. The bits are therefore split into
blocks, some of which must be identical in any matching pair. Each combination of those blocks has
its own permutation, a *table*, which puts them first and requires them to match exactly.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    expr,
    get,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from coatcast.llm.batches import to_list_array
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.ranking import with_rank

TILE_SIZE, FAN_OUT = 2048, 64

# Number of node pairs a task expands at once, and of members per side whose edges it merges into one forest.
_FRONTIER, _MERGED_MEMBERS = 1 << 14, 1 << 20

# Maximum number of leading blocks that must match exactly in a table.
_MAX_SHARED_BLOCKS = 3

_TILE_SCHEMA = (
    "table_no int, first_rank bigint, always bigint, ever bigint, members array<bigint>"
)


class Table(NamedTuple):
    """A permutation of bit blocks, each given as (lowest bit, width), and a signed mask of the bits that must match."""

    blocks: tuple[tuple[int, int], ...]
    shared_bits: int


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_bits: int,
    tile_size: int = TILE_SIZE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of pairs within Hamming distance ``max_bits``.

    ``fingerprints`` holds ``num_fingerprints`` distinct values of ``fingerprint``. Each tile pair emits
    a spanning forest rather than all matching pairs, so it produces fewer edges than it has members.
    """
    tables = choose_tables(max_bits, num_fingerprints / tile_size)
    tiles, num_tiles = checkpoint_and_sum(
        _build_tiles(fingerprints, tables, tile_size), columnar=True
    )
    pairs = _find_candidate_tile_pairs(
        tiles.drop("members"), num_tiles, tables, max_bits, fan_out
    )
    for side in "ab":
        members = tiles.selectExpr(
            "table_no", f"first_rank AS {side}", f"members AS members_{side}"
        )
        pairs = pairs.join(members.hint("merge"), ["table_no", side])

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _MERGED_MEMBERS // tile_size)
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            forests = [
                build_spanning_forest(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    tables[table_no].shared_bits,
                    max_bits,
                )
                for table_no, left, right in zip(
                    chunk["table_no"].to_pylist(),
                    chunk["members_a"],
                    chunk["members_b"],
                )
            ]
            members, member_indices = np.unique(np.hstack(forests), return_inverse=True)
            yield pa.record_batch(
                list(
                    _build_star_edges(
                        members, _merge_labels(np.arange(len(members)), *member_indices)
                    )
                ),
                ["a", "b"],
            )

    return pairs.mapInArrow(build_edges, "a bigint, b bigint")


def choose_tables(max_bits: int, num_tiles: float) -> list[Table]:
    """Choose tables that together cover all matching pairs, with enough leading bits to separate ``num_tiles`` tiles."""
    if not 0 <= max_bits <= 64 - _MAX_SHARED_BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {64 - _MAX_SHARED_BLOCKS}.")
    num_shared = 1
    while (
        num_shared < _MAX_SHARED_BLOCKS
        and 2 ** (64 * num_shared / (max_bits + num_shared)) < num_tiles
    ):
        num_shared += 1
    bounds = [
        64 * i // (max_bits + num_shared) for i in range(max_bits + num_shared + 1)
    ]
    blocks = [(low, high - low) for low, high in pairwise(bounds)]
    tables = []
    for leading in combinations(blocks, num_shared):
        mask = np.uint64(sum(((1 << width) - 1) << low for low, width in leading))
        tables.append(
            Table(
                (*leading, *(block for block in blocks if block not in leading)),
                int(mask.view(np.int64)),
            )
        )
    return tables


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray, shared_bits: int, max_bits: int
) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root fingerprint in two tiles to its component's minimum."""
    is_self_join = np.array_equal(left, right)
    depth = (max(len(left), len(right)) - 1).bit_length()
    left, right = (
        np.pad(side, (0, (1 << depth) - len(side)), "edge") for side in (left, right)
    )
    members, member_indices = np.unique(np.stack([left, right]), return_inverse=True)
    labels = np.arange(len(members))
    levels_a = _build_tree_levels(left)
    levels_b = _build_tree_levels(right)
    stack = [(0, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack and labels.any():
        level, a, b = stack.pop()
        (and_masks_a, or_masks_a), (and_masks_b, or_masks_b) = (
            levels_a[level],
            levels_b[level],
        )
        diff_bits = and_masks_a[a] & ~or_masks_b[b] | and_masks_b[b] & ~or_masks_a[a]
        is_candidate = (diff_bits & shared_bits == 0) & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_bits
        )
        if is_self_join:
            is_candidate &= a <= b
        a, b = a[is_candidate], b[is_candidate]
        if level == depth:
            labels = _merge_labels(labels, member_indices[0, a], member_indices[1, b])
            continue
        a, b = (2 * a[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * b[:, None] + [0, 1, 0, 1]
        ).ravel()
        stack += [
            (level + 1, a[i : i + _FRONTIER], b[i : i + _FRONTIER])
            for i in range(0, len(a), _FRONTIER)
        ]
    return _build_star_edges(members, labels)


def _build_star_edges(members: np.ndarray, labels: np.ndarray) -> np.ndarray:
    non_roots = np.flatnonzero(labels != np.arange(len(members)))
    return members[np.stack([non_roots, labels[non_roots]])]


def _build_tree_levels(leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the bitwise AND and OR masks for each level of a binary tree over ``leaves``, root first."""
    levels = [(leaves, leaves)]
    while len(levels[0][0]) > 1:
        and_masks, or_masks = levels[0]
        levels.insert(
            0, (and_masks[::2] & and_masks[1::2], or_masks[::2] | or_masks[1::2])
        )
    return levels


def _merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair of members (union-find). Each set is labelled by its smallest member."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels


def _build_tiles(
    fingerprints: DataFrame, tables: Sequence[Table], tile_size: int
) -> DataFrame:
    """Sort the fingerprints by Gray rank for each table and split them into tiles."""

    def permute_blocks(table: Table) -> Column:
        def append_block(acc: Column, block: tuple[int, int]) -> Column:
            low, width = block
            bits = shiftrightunsigned(
                shiftleft("fingerprint", 64 - low - width), 64 - width
            )
            return shiftleft(acc, width).bitwiseOR(bits)

        return reduce(append_block, table.blocks, lit(0).cast("long"))

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, table_nos, ranks = (column.to_numpy() for column in batch.columns)
            index_in_table = np.arange(len(ranks)) - np.searchsorted(
                table_nos, table_nos
            )
            tile_starts = np.flatnonzero(index_in_table % tile_size == 0)
            yield pa.record_batch(
                {
                    "table_no": table_nos[tile_starts],
                    "first_rank": ranks[tile_starts],
                    "always": np.bitwise_and.reduceat(members, tile_starts),
                    "ever": np.bitwise_or.reduceat(members, tile_starts),
                    "members": to_list_array(
                        np.append(tile_starts, len(members)), members
                    ),
                }
            )

    codes = posexplode(array(*map(permute_blocks, tables))).alias("table_no", "rank")
    ranked = fingerprints.select("fingerprint", codes)
    # Decode each Gray code to its rank with a prefix XOR from the most significant bit.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    ordered = ranked.repartitionByRange("table_no", "rank").sortWithinPartitions(
        "table_no", "rank"
    )
    return ordered.mapInArrow(split_into_tiles, _TILE_SCHEMA)


def _find_candidate_tile_pairs(
    tiles: DataFrame,
    num_tiles: int,
    tables: Sequence[Table],
    max_bits: int,
    fan_out: int,
) -> DataFrame:
    """Return the tile pairs not pruned at any tree level. ``a`` and ``b`` identify each tile by its first rank."""
    tiles = cut(with_rank(tiles, ["table_no"], ["first_rank"]))
    diff_bits = expr("a.always & ~b.ever | b.always & ~a.ever")
    shared_bits = get(
        array(*(lit(table.shared_bits).cast("long") for table in tables)), "table_no"
    )
    is_candidate = (diff_bits.bitwiseAND(shared_bits) == 0) & (
        bit_count(diff_bits) <= max_bits
    )
    node_sizes = [1]
    while node_sizes[0] * fan_out < num_tiles:
        node_sizes.insert(0, node_sizes[0] * fan_out)

    pairs = tiles.filter("place = 1").selectExpr(
        "table_no", "struct(0L AS node) AS a", "struct(0L AS node) AS b"
    )
    for node_size in node_sizes:
        nodes = tiles.groupBy(
            "table_no", expr(f"(place - 1) div {node_size} AS node")
        ).agg(
            bit_and("always").alias("always"),
            bit_or("ever").alias("ever"),
            F.min("first_rank").alias("first_rank"),
        )
        for side in "ab":
            children = nodes.selectExpr(
                "table_no", f"node div {fan_out} AS parent", f"struct(*) AS {side}"
            )
            parents = pairs.withColumn("parent", col(f"{side}.node")).drop(side)
            pairs = parents.join(children, ["table_no", "parent"]).drop("parent")
        pairs = pairs.filter(expr("a.node <= b.node") & is_candidate)
    return pairs.selectExpr("table_no", "a.first_rank AS a", "b.first_rank AS b")
