"""Compare models on sharded variants with the same models on a plain matrix, using more variants than dogs."""

import math

import numpy as np
import pytest
from coatcast.limits import TILE_VARIANTS
from coatcast.models import wide_trees
from tests.support import records, measure_peak_memory_mb

N_DOGS, N_TRAIN, N_VARIANTS = 120, 96, 200

# Synthetic genotype calls (3 = missing). Labels are derived from the first variant and flipped for a few dogs.
CALLS = np.random.default_rng(1).choice(
    4, (N_VARIANTS, N_DOGS), p=[0.45, 0.3, 0.23, 0.02]
)
LABELS = (np.isin(CALLS[0], [1, 2]) ^ (np.arange(N_DOGS) % 13 == 0)).astype(int)


def reference_tree_predictions(
    calls: np.ndarray,
    gradient: np.ndarray,
    weight: np.ndarray,
    node_mask: np.ndarray,
    depth: int,
):
    """Recursively fit a single boosted tree and return its prediction for each dog."""

    def node_score(mask: np.ndarray) -> float:
        return (
            gradient[mask].sum() ** 2 / (weight[mask].sum() + 1)
            if weight[mask].sum() >= 1
            else -math.inf
        )

    right_mask = max(
        (variant_calls > threshold for variant_calls in calls for threshold in (0, 1)),
        key=lambda split: node_score(node_mask & split)
        + node_score(node_mask & ~split),
    )
    if not depth or node_score(node_mask & right_mask) + node_score(
        node_mask & ~right_mask
    ) <= max(node_score(node_mask), 0):
        return node_mask * gradient[node_mask].sum() / (weight[node_mask].sum() + 1)
    return sum(
        reference_tree_predictions(
            calls, gradient, weight, node_mask & branch_mask, depth - 1
        )
        for branch_mask in (right_mask, ~right_mask)
    )


def test_masked_stat_sums_are_exact_beyond_float32_precision():
    rng, n_dogs = np.random.default_rng(2), 9000
    packed_stats = (
        rng.integers(2**14 - 9, 2**14 + 1, n_dogs) * np.repeat([1, -1], 4500) << 32
    ) + 4095
    level = wide_trees.TreeLevel(
        "coat",
        5,
        None,
        1,
        0,
        np.array([4500, 4500]),
        rng.permutation(n_dogs),
        packed_stats,
    )
    split_masks = rng.random((2, n_dogs, 5)) < 0.9
    actual = wide_trees._sum_masked_stats(
        level, np.repeat([0, 1], 4500), split_masks.astype(np.float32)
    )
    expected = np.add.reduceat(
        split_masks[:, level.dogs].transpose(1, 2, 0) * packed_stats[:, None, None],
        [0, 4500],
    )
    assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("dogs", [300, 2500])
def test_boosting_unpacks_few_variants_and_still_finds_the_best_splits(
    monkeypatch, dogs
):
    # Synthetic calls with every variant duplicated, so each best split has a tie.
    rng = np.random.default_rng(4)
    levels = {}
    unpacked_counts = []
    original_propose = wide_trees._propose
    calls = np.tile(rng.integers(0, 3, (dogs, 1001), np.uint8), 2)
    for model_id, (n_variants, node_sizes) in enumerate(
        [(2002, [dogs]), (777, [2, 98, dogs - 150]), (2002, [1])]
    ):
        packed_stats = (
            rng.integers(-(2**14), 2**14, sum(node_sizes)) << 32
        ) + rng.integers(4097, size=sum(node_sizes))
        dog_indices = rng.permutation(dogs)[: sum(node_sizes)]
        levels[model_id] = wide_trees.TreeLevel(
            "coat",
            n_variants,
            None,
            2**14,
            0,
            np.array(node_sizes),
            dog_indices,
            packed_stats,
        )
    packed_masks = wide_trees._pack_split_masks(calls)
    shards = [
        ("coat", offset, 286, packed_masks[:, offset : offset + 286].tobytes())
        for offset in range(0, 2002, 286)
    ]
    monkeypatch.setattr(
        wide_trees,
        "_propose",
        lambda *args: unpacked_counts.append(args[1].shape[1])
        or original_propose(*args),
    )
    actual = wide_trees._find_partition_splits(reversed(shards), levels)
    assert sum(unpacked_counts) < 40
    for model_id, level in levels.items():
        expected = original_propose(level, calls, 0)
        has_split = expected.gain > 0
        assert actual[model_id].gain.clip(0).tolist() == expected.gain.clip(0).tolist()
        assert (
            actual[model_id].place[has_split].tolist()
            == expected.place[has_split].tolist()
        )
        assert (actual[model_id].goes_right == expected.goes_right)[
            np.repeat(has_split, level.sizes)
        ].all()


def test_forest_split_search_does_not_materialize_full_candidate_matrix():
    # Synthetic calls for 1,000 dogs, where every variant equals the label.
    labels = np.arange(1000) % 2
    root_nodes = (
        np.full(100, 1000),
        np.tile(np.arange(1000), 100),
        np.tile((labels << 32) + 1, 100),
    )
    level = wide_trees.TreeLevel("coat", 2025, 45, 0, 0, *root_nodes)
    calls = np.tile(labels.astype(np.uint8)[:, None], 2025)
    splits, peak_mb = measure_peak_memory_mb(
        lambda: wide_trees._propose(level, calls, 0)
    )
    assert (
        splits.gain.tolist() == [250] * 100
        and splits.goes_right.tolist() == labels.tolist() * 100
    )
    assert peak_mb < 10


def test_later_passes_keep_only_the_shards_of_unfinished_models(spark):
    shards = spark.sparkContext.parallelize(
        [(trait, offset) for trait in ("red", "tan") for offset in (0, 16, 32)], 2
    )
    assert wide_trees._persist_leading_shards(shards, {"tan": 17}).collect() == [
        ("tan", 0),
        ("tan", 16),
    ]
