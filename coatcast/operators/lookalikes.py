"""Find strongly correlated variants anywhere in the genome by locality-sensitive hashing (LSH).

The higher the correlation of two centred dosage vectors, the more often the sign bits of their
random projections match (Charikar, 2002). Variants whose bits in a band all match, or all differ,
hash to the same bucket. The Hamming distance between full sketches filters out chance collisions,
and the remaining candidates are verified exactly.

More variants require longer bands, and therefore more of them. To keep the shuffle size independent
of the band count, bands are organised into a few families that share a bit prefix. Spark groups the
sketches by prefix once per family, and each task buckets its group by the remaining bits of each band.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from coatcast.functions.calls import (
    MISSING,
    to_binary_array,
    to_byte_matrix,
    to_call_matrix,
)
from coatcast.limits import GROUP_ROWS
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.linkage import SITE_COLUMNS, squared_correlation
from coatcast.operators.partitioning import (
    find_skewed_groups,
    explode_shards,
    with_join_hint,
    skew_aware_join,
    assign_shard,
    with_shard_count,
)
from coatcast.settings import SEED

_SKETCH_BITS = 512
_SLOTS_AT_ONCE = 4096
_PAIRS_AT_ONCE = 1 << 15
_BANDS_AT_ONCE = 8
_VARIANTS_PER_BUCKET = 8

# Minimum length of the bit prefix shared by the bands of a family.
_SHARED_PREFIX_BITS = 8

# False negative rates for pairs at the threshold: overall, and per family given that the pair shares its group.
_MISS_RATE, _FAMILY_MISS_RATE = 0.02, 0.15


def find_long_range_ld_pairs(
    variants: DataFrame, min_r2: float, window: int, min_call_rate: float
) -> DataFrame:
    """Find pairs with r^2 of at least ``min_r2`` that are not within ``window`` bases of each other.

    There are no false positives. The false negative rate is about 2% at the threshold and lower for
    stronger correlations. ``min_call_rate`` is the lowest call rate among ``variants``.
    """
    variants, variant_count = checkpoint_and_sum(variants.select(*SITE_COLUMNS))
    # Missing calls are imputed with the mean, which attenuates the correlation captured by the sign bits.
    match_prob = 1 - math.acos(math.sqrt(min_r2 * min_call_rate)) / math.pi
    prefix_len, bands = _choose_bands(
        variant_count, match_prob, GROUP_ROWS.of(variants.sparkSession)
    )
    candidates = cut(
        _candidates(
            _build_tiles(variants, variant_count, bands[:, 0, :prefix_len]),
            prefix_len,
            bands,
            match_prob,
            window,
        )
    )

    candidate_variants = candidates.selectExpr(
        "explode(array(variant_a, variant_b)) AS variant_no"
    ).distinct()
    calls = variants.join(with_join_hint(candidate_variants), "variant_no", "left_semi")
    pairs = candidates
    for side, other_side in ("ab", "ba"):
        side_calls = calls.selectExpr(
            f"variant_no AS variant_{side}", f"dosages AS dosages_{side}"
        )
        pairs = skew_aware_join(
            pairs, side_calls, [f"variant_{side}"], f"variant_{other_side}"
        )
    # Marked non-deterministic only to stop the filter from evaluating the UDF a second time.
    r2 = arrow_udf(_exact_r2, "double").asNondeterministic()("dosages_a", "dosages_b")
    return pairs.select("variant_a", "variant_b", r2.alias("r2")).filter(
        col("r2") >= min_r2
    )


def _choose_bands(
    variant_count: int, match_prob: float, capacity: int
) -> tuple[int, np.ndarray]:
    """Return the shared prefix length and the sketch bit indices for each family and band.

    Band length grows with ``variant_count`` to keep bucket sizes stable. The prefix grows only once groups fill a task.
    """
    prefix_len = max(
        _SHARED_PREFIX_BITS, 2 + math.ceil(math.log2(max(1, variant_count / capacity)))
    )
    suffix_len = max(
        0,
        1
        + math.ceil(math.log2(max(1, variant_count / _VARIANTS_PER_BUCKET)))
        - prefix_len,
    )
    band_count = (
        math.ceil(math.log(_FAMILY_MISS_RATE, 1 - match_prob**suffix_len))
        if match_prob**suffix_len < 1
        else 1
    )
    family_recall = match_prob**prefix_len * (
        1 - (1 - match_prob**suffix_len) ** band_count
    )
    rng, families = np.random.default_rng(SEED), []
    for _ in range(math.ceil(-math.log(_MISS_RATE) / family_recall)):
        prefix_bits, remaining_bits = np.split(
            rng.permutation(_SKETCH_BITS), [prefix_len]
        )
        families.append(
            [
                [*prefix_bits, *rng.choice(remaining_bits, suffix_len, replace=False)]
                for _ in range(band_count)
            ]
        )
    return prefix_len, np.array(families)


def _build_tiles(
    variants: DataFrame, variant_count: int, prefix_bits: np.ndarray
) -> DataFrame:
    """Assign each variant's ``sketch`` to one ``group`` per family. Skewed groups get one tile per pair of shards."""

    @arrow_udf("groups array<bigint>, sketch binary")
    def compute_signature(dosages: pa.Array) -> pa.Array:
        signs = _projection_signs(to_call_matrix(dosages))
        groups = np.tile(np.arange(len(prefix_bits)), (len(signs), 1))
        for bit_indices in prefix_bits.T[1:]:
            groups = groups << 1 | (
                signs[:, bit_indices] != signs[:, prefix_bits[:, 0]]
            )
        group_lists = pa.ListArray.from_arrays(
            np.arange(len(signs) + 1, dtype=np.int32) * len(prefix_bits), groups.ravel()
        )
        return pa.StructArray.from_arrays(
            [group_lists, to_binary_array(np.packbits(signs, axis=1))],
            ["groups", "sketch"],
        )

    spark = variants.sparkSession
    capacity = GROUP_ROWS.of(variants.sparkSession)
    partition_count = max(
        spark.sparkContext.defaultParallelism, math.ceil(4 * variant_count / capacity)
    )
    signatures = variants.select(
        "variant_no", "chrom", "pos", compute_signature("dosages").alias("signs")
    )
    entries = cut(signatures.repartition(partition_count, "variant_no")).selectExpr(
        "variant_no", "chrom", "pos", "signs.sketch", "explode(signs.groups) AS group"
    )
    sharded = with_shard_count(
        entries, find_skewed_groups(entries, ["group"], capacity), ["group"]
    )
    shard_pairs = sharded.withColumn("shard", assign_shard("variant_no")).withColumn(
        "other", explode_shards()
    )
    tile_expr = "bigint(least(shard, other)) * shards + greatest(shard, other) AS tile"
    tiles = shard_pairs.selectExpr(
        *entries.columns, tile_expr, "tinyint(sign(shard - other)) AS side"
    )
    return tiles.repartition(partition_count, "group", "tile")


def _candidates(
    tiles: DataFrame, prefix_len: int, bands: np.ndarray, match_prob: float, window: int
) -> DataFrame:
    """Find distant pairs with nearly equal or complementary sketches, emitting each at its first bucket collision."""
    band_masks = _pack_to_uint64(
        (np.vstack(bands)[..., None] == np.arange(_SKETCH_BITS)).any(axis=1)
    )
    expected_hamming = _SKETCH_BITS * (1 - match_prob)
    max_hamming = math.ceil(
        expected_hamming + 3.5 * math.sqrt(expected_hamming * match_prob)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("chrom", "ascending"), ("pos", "ascending")])
        family = tile["group"][0].as_py() >> prefix_len - 1
        side = tile["side"].to_numpy()
        sketches = to_byte_matrix(tile["sketch"].combine_chunks(), 0)
        # Normalise sketches to the same first prefix bit, so that complementary sketches become equal.
        sketches = (
            sketches ^ 0xFF * _get_sign_bits(sketches.T, bands[family, 0, 0])[:, None]
        )
        words = sketches.view(np.uint64)
        sketch_bytes = sketches.T.copy()
        window_ends = _find_window_ends(tile, window)
        pair_batches = [np.empty((2, 0), np.int64)]
        for band_index, band in enumerate(bands[family], family * bands.shape[1]):
            buckets = np.zeros(
                len(tile), np.min_scalar_type((1 << len(band) - prefix_len) - 1)
            )
            for bit_index in band[prefix_len:]:
                buckets += buckets + _get_sign_bits(sketch_bytes, bit_index)
            for a, b in _iter_distant_pairs(buckets, window_ends):
                diff_bits = words.take(a, axis=0) ^ words.take(b, axis=0)
                matches = np.flatnonzero(
                    np.bitwise_count(diff_bits) @ np.ones(words.shape[1], np.float32)
                    <= max_hamming
                )
                matches = matches[side[a[matches]] == -side[b[matches]]]
                for start in range(0, band_index, _BANDS_AT_ONCE):
                    if not len(matches):
                        break
                    previous_masks = band_masks[
                        start : min(band_index, start + _BANDS_AT_ONCE)
                    ]
                    matches = matches[
                        (diff_bits[matches, None] & previous_masks)
                        .any(axis=2)
                        .all(axis=1)
                    ]
                pair_batches.append(np.stack([a[matches], b[matches]]))
        variant_nos = tile["variant_no"].to_numpy()[np.hstack(pair_batches)]
        return pa.table(
            {"variant_a": variant_nos.min(axis=0), "variant_b": variant_nos.max(axis=0)}
        )

    return (
        tiles.groupBy("group", "tile")
        .applyInArrow(search_tile, "variant_a bigint, variant_b bigint")
        .distinct()
    )


def _find_window_ends(sites: pa.Table, window: int) -> np.ndarray:
    """Return the exclusive end index of each site's window. ``sites`` must be sorted by chromosome and position."""
    chrom_codes = sites["chrom"].combine_chunks().dictionary_encode().indices.to_numpy()
    pos = sites["pos"].to_numpy()
    starts = np.flatnonzero(np.diff(chrom_codes, prepend=-1))
    ends = [
        start + chrom_pos.searchsorted(chrom_pos + window, "right")
        for start, chrom_pos in zip(starts, np.split(pos, starts[1:]))
    ]
    return np.maximum(np.concatenate(ends), np.arange(len(pos)) + 1)


def _iter_distant_pairs(
    buckets: np.ndarray, window_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs, pairing each row with the rows in its bucket at or after its window end.

    Large buckets usually come from a single block of linked variants, so this avoids enumerating their pairs.
    """
    order = buckets.argsort(stable=True)
    sorted_buckets = buckets[order].astype(np.int64)
    partner_starts = (sorted_buckets << 32 | order).searchsorted(
        sorted_buckets << 32 | window_ends[order]
    )
    counts = np.bincount(sorted_buckets).cumsum()[sorted_buckets] - partner_starts
    offsets = counts.cumsum() - counts
    batch_bounds = np.unique(
        np.append(
            offsets.searchsorted(np.arange(0, counts.sum(), _PAIRS_AT_ONCE)), len(order)
        )
    )
    for batch in map(slice, batch_bounds, batch_bounds[1:]):
        partner_offsets = np.repeat(
            partner_starts[batch] - offsets[batch] + offsets[batch.start], counts[batch]
        )
        yield np.repeat(order[batch], counts[batch]), order[
            partner_offsets + np.arange(len(partner_offsets))
        ]


def _get_sign_bits(sketch_bytes: np.ndarray, bit_index: int) -> np.ndarray:
    return sketch_bytes[bit_index // 8] >> int(7 - bit_index % 8) & 1


def _projection_signs(calls: np.ndarray) -> np.ndarray:
    is_called = calls != MISSING
    mean = (
        (calls * is_called).sum(axis=1) / np.maximum(is_called.sum(axis=1), 1)
    ).astype(np.float32)
    rng = np.random.default_rng(SEED)
    projections = np.zeros((len(calls), _SKETCH_BITS), np.float32)
    for start in range(0, calls.shape[1], _SLOTS_AT_ONCE):
        slots = slice(start, start + _SLOTS_AT_ONCE)
        centred = (calls[:, slots] - mean[:, None]) * is_called[:, slots]
        projections += centred @ rng.standard_normal(
            (centred.shape[1], projections.shape[1]), np.float32
        )
    return projections > 0


def _pack_to_uint64(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view(np.uint64)


def _exact_r2(first: pa.Array, second: pa.Array) -> pa.Array:
    left = to_call_matrix(first)
    right = to_call_matrix(second)
    slot_count = min(left.shape[1], right.shape[1])
    _, r2 = squared_correlation(left[:, :slot_count], right[:, :slot_count], np.vecdot)
    return pa.array(r2, mask=np.isnan(r2))
