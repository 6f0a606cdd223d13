"""Random forests and gradient-boosted trees that scale to any number of variants.

Variants are sharded across the executors, each stored once. Trees grow level by level, and each pass
covers all cases, models and trees: the dogs in every open node are broadcast, each shard finds its
best split per node, and the results are reduced to the best overall. Network traffic depends on the
size of the cohort and the trees, not on the variant count. Sums are integers and ties go to the
earlier variant, so the trees do not depend on how the variants are sharded.

Boosting takes hundreds of short passes, so they run on an RDD to avoid query planning on each one. All
boosted nodes of a trait screen a shard together, and only the candidate variants are unpacked.
"""

import math
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, col, element_at, expr, lit

from coatcast.functions.calls import to_call_matrix
from coatcast.functions.distributions import uniform_hash
from coatcast.limits import TILE_VARIANTS
from coatcast.models.cases import Case
from coatcast.models.classifiers import Boosting, Forest
from coatcast.models.newton import sigmoid
from coatcast.models.preparation import Scaler
from coatcast.operators.checkpoints import cut
from coatcast.operators.cohort import Cohort
from coatcast.operators.ranking import with_rank
from coatcast.settings import SEED

# Scale factor for storing gradients and weights as fixed-point integers.
_FIXED_POINT_SCALE = 1 << 14

# Maximum number of dogs whose gradients or weights can be summed exactly in float32.
_MAX_DOGS_PER_EXACT_SUM = (1 << 24) // _FIXED_POINT_SCALE

# Maximum shards per task, and the minimum gain that is not treated as rounding error.
_SHARDS_PER_TASK, _LEAST_GAIN = 256, 1e-6

# Lookup table from each byte value to its eight bits.
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)

# Minimum variant count that makes screening worthwhile, and the number of nodes per lookup batch.
_SCREENED_VARIANTS, _NODES_AT_ONCE = 128, 4

# Splits scoring above this fraction of the best remain candidates. The margin far exceeds float32 error.
_NEAR_TIE_RATIO = 1 - 1e-5


class TreeLevel(NamedTuple):
    """The open nodes of one model: their ``sizes``, and their ``dogs`` and ``shares`` grouped by node.

    Each entry of ``shares`` packs a dog's gradient into the upper 32 bits and its weight into the
    lower 32, so one sum aggregates both. The model's features are the trait's first ``feature_count``
    variants. Each node samples one variant out of every ``stride``, or uses all if ``stride`` is None.
    """

    trait: str
    feature_count: int
    stride: int | None
    penalty: int
    depth: int
    sizes: np.ndarray
    dogs: np.ndarray
    shares: np.ndarray


class Splits(NamedTuple):
    """The split ``gain`` and variant index (``place``) for each node, and a ``goes_right`` flag for each dog."""

    gain: np.ndarray
    place: np.ndarray
    sizes: np.ndarray
    goes_right: np.ndarray

    def better_of(self, other: "Splits") -> "Splits":
        use_other = (other.gain > self.gain) | (other.gain == self.gain) & (
            other.place < self.place
        )
        goes_right = np.where(
            np.repeat(use_other, self.sizes), other.goes_right, self.goes_right
        )
        return Splits(
            np.maximum(self.gain, other.gain),
            np.where(use_other, other.place, self.place),
            self.sizes,
            goes_right,
        )


# A training coroutine: yields each tree level, receives its splits, and finally returns one value per dog.
type Growth = Generator[TreeLevel, Splits, np.ndarray]


def predict_with_trees(
    variants: DataFrame,
    order_by: Sequence[str],
    cohort: Cohort,
    cases: Sequence[Case],
    classifiers: Mapping[str, Forest | Boosting],
) -> DataFrame:
    """Fit each case and return ``label`` and ``probability`` for its test dogs.

    Each case uses its trait's top variants, ranked by ``order_by``.
    """
    spark = variants.sparkSession
    fits = [
        (case, name) for case in cases if not case.skip_reason for name in classifiers
    ]
    if not fits:
        return spark.createDataFrame([], "trait string")
    if max(case.n_train for case, _ in fits) * _FIXED_POINT_SCALE >= 1 << 31:
        raise ValueError(
            f"Trees on variants take fewer than {(1 << 31) // _FIXED_POINT_SCALE:,} training dogs."
        )
    trainers = {}
    for fit_id, (case, name) in enumerate(fits):
        fit_model = (
            _fit_random_forest
            if isinstance(classifiers[name], Forest)
            else _fit_gradient_boosting
        )
        trainers[fit_id] = fit_model(
            classifiers[name],
            case,
            _order_training_dogs_first(cohort, case.key["trait"]),
        )
    cached_rdds = [
        _build_shards(variants, order_by, cohort, [case for case, _ in fits])
    ]
    tables = []
    cached_counts = _max_features_by_trait(
        (case.key["trait"], case.feature_count) for case, _ in fits
    )
    pending_splits = dict.fromkeys(trainers)
    shard_width = TILE_VARIANTS.of(spark)
    while pending_splits:
        levels = {}
        for fit_id, splits in pending_splits.items():
            try:
                levels[fit_id] = trainers[fit_id].send(splits)
            except StopIteration as stop:
                tables.append(
                    _build_prediction_table(*fits[fit_id], cohort, stop.value)
                )
        # Models with few variants take the most passes, so prune the shards that only finished models used.
        required_counts = _max_features_by_trait(
            (level.trait, level.feature_count) for level in levels.values()
        )
        if levels and sum(cached_counts.values()) > 2 * sum(
            required_counts.values()
        ) + shard_width * len(cached_counts):
            cached_counts = required_counts
            cached_rdds.append(_persist_leading_shards(cached_rdds[0], required_counts))
        pending_splits = levels and _find_best_splits(cached_rdds[-1], levels)
    for shards in cached_rdds:
        shards.unpersist()
    return spark.createDataFrame(pa.concat_tables(tables))


def _fit_random_forest(forest: Forest, case: Case, dogs: np.recarray) -> Growth:
    """Fit a random forest and return each dog's predicted probability.

    With label times weight as the gradient and no penalty, a split's gain is its decrease in Gini impurity.
    """
    weights = np.zeros((forest.trees, len(dogs)), np.int64)
    uniform_probs = np.full(case.n_train, 1 / case.n_train)
    weights[:, ~dogs.is_test] = np.random.default_rng(SEED).multinomial(
        case.n_train, uniform_probs, forest.trees
    )
    in_tree = (weights > 0) | dogs.is_test
    packed_stats = (weights * dogs.label << 32) + weights
    stride = math.isqrt(case.feature_count)
    roots = (
        in_tree.sum(axis=1),
        in_tree.nonzero()[1].astype(np.int32),
        packed_stats[in_tree],
    )
    votes = yield from _grow_trees(
        TreeLevel(case.key["trait"], case.feature_count, stride, 0, 0, *roots),
        forest.depth,
    )
    return votes / forest.trees


def _fit_gradient_boosting(boosting: Boosting, case: Case, dogs: np.recarray) -> Growth:
    """Fit gradient-boosted trees and return each dog's predicted probability.

    Each leaf value is a Newton step on the logistic loss, with an L2 penalty of 1.
    """
    scores = np.full(len(dogs), math.log(case.train_cases / case.train_controls))
    root = np.array([len(dogs)]), np.arange(len(dogs), dtype=np.int32)
    for _ in range(boosting.trees):
        probs = sigmoid(scores)
        gradient, weight = np.rint(
            _FIXED_POINT_SCALE
            * ~dogs.is_test
            * [dogs.label - probs, probs * (1 - probs)]
        ).astype(int)
        level = TreeLevel(
            case.key["trait"],
            case.feature_count,
            None,
            _FIXED_POINT_SCALE,
            0,
            *root,
            (gradient << 32) + weight,
        )
        scores = scores + boosting.rate * (
            yield from _grow_trees(level, boosting.depth)
        )
    return sigmoid(scores)


def _grow_trees(level: TreeLevel, depth: int) -> Growth:
    """Grow trees from the roots in ``level`` and return each dog's summed leaf values. Test dogs have zero weight."""
    totals = np.zeros(level.dogs.max() + 1)
    while len(level.sizes):
        gradient, weight = _unpack_gradients_and_weights(
            np.add.reduceat(level.shares, level.sizes.cumsum() - level.sizes)
        )
        node_idx = _node_index_per_dog(level)
        can_split = level.depth < depth and weight.max() >= 2 * max(level.penalty, 1)
        splits = (yield level) if can_split else None
        in_leaf = (
            (splits.gain < _LEAST_GAIN)[node_idx]
            if splits
            else np.ones(len(node_idx), bool)
        )
        totals += np.bincount(
            level.dogs[in_leaf],
            (gradient / (weight + level.penalty))[node_idx[in_leaf]],
            len(totals),
        )
        if in_leaf.all():
            break
        child_idx = (2 * node_idx + splits.goes_right)[~in_leaf]
        order = np.flatnonzero(~in_leaf)[np.argsort(child_idx, kind="stable")]
        sizes = np.bincount(child_idx)
        level = level._replace(
            depth=level.depth + 1,
            sizes=sizes[sizes > 0],
            dogs=level.dogs[order],
            shares=level.shares[order],
        )
    return totals


def _find_best_splits(shards: RDD, levels: dict[int, TreeLevel]) -> dict[int, Splits]:
    """Find each level's best splits in one pass over all shards.

    Tasks exchange plain tuples because this package may not be installed on the executors.
    """
    broadcast_levels = shards.context.broadcast(
        {fit_id: tuple(level) for fit_id, level in levels.items()}
    )

    def merge_splits(
        acc: dict[int, tuple], other: dict[int, tuple]
    ) -> dict[int, tuple]:
        return (
            acc
            | other
            | {
                i: tuple(Splits(*acc[i]).better_of(Splits(*other[i])))
                for i in acc.keys() & other
            }
        )

    def find_local_splits(partition: Iterable[Row]) -> Iterator[dict[int, tuple]]:
        best = _find_partition_splits(
            partition,
            {i: TreeLevel(*level) for i, level in broadcast_levels.value.items()},
        )
        yield {i: tuple(splits) for i, splits in best.items()}

    reduce_depth = max(1, math.ceil(math.log(shards.getNumPartitions(), 32)))
    best_splits = shards.mapPartitions(find_local_splits).treeReduce(
        merge_splits, reduce_depth
    )
    broadcast_levels.destroy()
    return {fit_id: Splits(*splits) for fit_id, splits in best_splits.items()}


def _find_partition_splits(
    shards: Iterable[tuple], levels: dict[int, TreeLevel]
) -> dict[int, Splits]:
    """Find the best splits within one partition, for the levels that use its variants."""
    best, candidate_filters = {}, {}

    def update_best(fit_id: int, splits: Splits) -> None:
        best[fit_id] = best[fit_id].better_of(splits) if fit_id in best else splits

    for trait, first, width, masks in shards:
        masks = np.frombuffer(masks, np.uint8).reshape(-1, width, 2)
        n_variants = {
            i: min(width, level.feature_count - first)
            for i, level in levels.items()
            if level.trait == trait
        }
        screened_ids = tuple(
            i
            for i in n_variants
            if levels[i].stride is None and n_variants[i] >= _SCREENED_VARIANTS
        )
        if unscreened_ids := [
            i for i in n_variants if n_variants[i] > 0 and i not in screened_ids
        ]:
            calls = _unpack_split_masks(
                masks[:, : max(n_variants[i] for i in unscreened_ids)]
            )
            for fit_id in unscreened_ids:
                update_best(fit_id, _propose(levels[fit_id], calls, first))
        if not screened_ids:
            continue
        if screened_ids not in candidate_filters:
            candidate_filters[screened_ids] = _SplitCandidateFilter(
                [levels[i] for i in screened_ids], 8 * len(masks)
            )
        for fit_id, columns in zip(
            screened_ids, candidate_filters[screened_ids].contenders(masks, first)
        ):
            if len(columns) or fit_id not in best:
                # Every level needs a result, even if no variant has positive gain.
                columns = columns if len(columns) else np.zeros(1, int)
                splits = _propose(
                    levels[fit_id], _unpack_split_masks(masks[:, columns]), 0
                )
                update_best(
                    fit_id, splits._replace(place=first + columns[splits.place])
                )
    return best


class _SplitCandidateFilter:
    """Filters out variants that cannot be the best split for any node in one trait's boosted levels.

    Sums are exact and only their quotients are rounded, so best splits and ties are never dropped.
    """

    def __init__(self, levels: Sequence[TreeLevel], dog_count: int):
        stats = np.hstack(
            [
                _expand_stats_by_node(level, _node_index_per_dog(level), dog_count)
                for level in levels
            ]
        )
        level_idx = np.repeat(
            np.arange(len(levels)), [len(level.sizes) for level in levels]
        )
        penalty = np.array([level.penalty for level in levels])[level_idx]
        totals = stats.sum(axis=2, dtype=float)
        can_split = totals[1] >= 2 * penalty
        dtype = (
            np.float32
            if np.count_nonzero(stats.any(axis=(0, 1))) <= _MAX_DOGS_PER_EXACT_SUM
            else np.float64
        )
        self._shares = stats[:, can_split].astype(dtype)
        self._whole = totals[:, can_split, None].astype(dtype)
        self._penalty = penalty[can_split, None].astype(dtype)
        self._nodes = [level_idx[can_split] == i for i in range(len(levels))]
        self._feature_counts = np.array([level.feature_count for level in levels])[
            level_idx[can_split], None
        ]
        self._best = self._whole[0] ** 2 / (self._whole[1] + self._penalty)

    def contenders(self, masks: np.ndarray, first: int) -> list[np.ndarray]:
        """Return, for each level, the shard columns that score close to a node's best split so far."""
        is_candidate = np.zeros((len(self._best), masks.shape[1]), bool)
        masks = masks.reshape(len(masks), -1)
        for start in range(0, len(is_candidate), _NODES_AT_ONCE):
            batch = slice(start, start + _NODES_AT_ONCE)
            right = _sum_stats_by_lookup(self._shares[:, batch], masks)
            penalty = self._penalty[batch]
            left = self._whole[:, batch] - right
            scores = right[0] ** 2 / (right[1] + penalty) + left[0] ** 2 / (
                left[1] + penalty
            )
            scores *= np.minimum(right[1], left[1]) >= penalty
            if (ends := 2 * (self._feature_counts[batch] - first)).min() < scores.shape[
                1
            ]:
                scores *= np.arange(scores.shape[1]) < ends
            self._best[batch] = np.maximum(
                self._best[batch], scores.max(axis=1, keepdims=True)
            )
            nodes, split_idx = np.divmod(
                np.flatnonzero(scores > _NEAR_TIE_RATIO * self._best[batch]),
                scores.shape[1],
            )
            is_candidate[start + nodes, split_idx // 2] = True
        return [
            np.flatnonzero(is_candidate[nodes].any(axis=0)) for nodes in self._nodes
        ]


def _sum_stats_by_lookup(shares: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Sum gradients and weights per node and packed mask.

    Each mask byte indexes a lookup table of partial sums over its eight dogs.
    """
    n_stats = shares.shape[0] * shares.shape[1]
    # Rows are copied fastest when their length is a power of two.
    stats_by_byte = np.zeros(
        (len(masks), 8, 1 << (n_stats - 1).bit_length()), shares.dtype
    )
    stats_by_byte[..., :n_stats] = shares.reshape(n_stats, -1, 8).transpose(1, 2, 0)
    active_bytes = np.flatnonzero(stats_by_byte.any(axis=(1, 2)))
    sums, buffer = np.zeros((2, masks.shape[1], stats_by_byte.shape[2]), shares.dtype)
    for byte_idx, table in zip(
        active_bytes, _BYTE_TO_BITS @ stats_by_byte[active_bytes]
    ):
        sums += table.take(masks[byte_idx], axis=0, out=buffer, mode="clip")
    return np.ascontiguousarray(sums.T[:n_stats]).reshape(*shares.shape[:2], -1)


def _pack_split_masks(calls: np.ndarray) -> np.ndarray:
    """Bit-pack each variant's ``calls > 0`` and ``calls > 1`` masks, eight dogs per byte."""
    return np.stack(
        [np.packbits(calls > threshold, axis=0) for threshold in (0, 1)], axis=2
    )


def _unpack_split_masks(masks: np.ndarray) -> np.ndarray:
    """Invert :func:`_pack_split_masks`. Padding bits in the last byte become rows of zeros."""
    bits = np.unpackbits(np.ascontiguousarray(masks.reshape(len(masks), -1).T), axis=1)
    return (bits[::2] + bits[1::2]).T


def _propose(level: TreeLevel, calls: np.ndarray, first: int) -> Splits:
    """Find each node's best split in a shard. ``calls`` has one row per dog and starts at variant index ``first``."""
    calls = calls[:, : level.feature_count - first]
    nodes = np.arange(len(level.sizes))
    node_idx = _node_index_per_dog(level)
    node_offsets = level.sizes.cumsum() - level.sizes
    if level.stride is None:
        columns = np.broadcast_to(
            np.arange(calls.shape[1]), (len(nodes), calls.shape[1])
        )
        right = _sum_masked_stats(
            level, node_idx, np.stack([calls > 0, calls > 1]).astype(np.float32)
        )
    else:
        starts = np.arange(
            first - first % level.stride, first + calls.shape[1], level.stride
        )
        draws = uniform_hash(level.depth, nodes[:, None], starts)
        columns = (
            starts
            - first
            + (draws * np.minimum(level.stride, level.feature_count - starts)).astype(
                int
            )
        )
        right = _sum_sampled_column_stats(
            level, node_idx, calls, columns.clip(0, calls.shape[1] - 1)
        )

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        gradient, weight = _unpack_gradients_and_weights(sums)
        score = np.square(gradient, dtype=float) / np.maximum(weight + level.penalty, 1)
        return np.where(weight >= max(level.penalty, 1), score, -np.inf)

    totals = np.add.reduceat(level.shares, node_offsets)[:, None, None]
    gains = (
        score_leaf(right)
        + score_leaf(totals - right)
        - np.maximum(score_leaf(totals), 0)
    )
    gains[(columns < 0) | (columns >= calls.shape[1])] = -np.inf
    best_idx, thresholds = np.divmod(gains.reshape(len(nodes), -1).argmax(axis=1), 2)
    best_columns = columns[nodes, best_idx]
    goes_right = (
        calls[level.dogs, best_columns.clip(0, calls.shape[1] - 1)[node_idx]]
        > thresholds[node_idx]
    )
    return Splits(
        gains[nodes, best_idx, thresholds],
        first + best_columns,
        level.sizes,
        goes_right,
    )


def _sum_masked_stats(
    level: TreeLevel, node_idx: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Sum the packed stats of the dogs in each mask per node, variant and threshold, using matrix products."""
    stats = _expand_stats_by_node(level, node_idx, masks.shape[1])
    blocks = (
        slice(i, i + _MAX_DOGS_PER_EXACT_SUM)
        for i in range(0, masks.shape[1], _MAX_DOGS_PER_EXACT_SUM)
    )
    sums = sum(
        (np.vstack(stats[..., block]) @ masks[:, block]).astype(np.int64)
        for block in blocks
    )
    gradient, weight = np.split(sums.transpose(1, 2, 0), 2)
    return (gradient << 32) + weight


def _sum_sampled_column_stats(
    level: TreeLevel, node_idx: np.ndarray, calls: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the same sums as :func:`_sum_masked_stats` for each node's sampled ``columns``.

    Columns are read one at a time for CPU cache locality.
    """
    sums = np.empty((*columns.shape, 2), np.int64)
    node_offsets = level.sizes.cumsum() - level.sizes
    flat_calls = calls.T.ravel()
    for i, column_offsets in enumerate(columns.T * len(calls)):
        dosages = flat_calls.take(column_offsets.take(node_idx) + level.dogs)
        for threshold in (0, 1):
            sums[:, i, threshold] = np.add.reduceat(
                (dosages > threshold) * level.shares, node_offsets
            )
    return sums


def _expand_stats_by_node(
    level: TreeLevel, node_idx: np.ndarray, dog_count: int
) -> np.ndarray:
    """Return dense gradients and weights indexed by node and dog, with zeros for dogs outside a node."""
    stats = np.zeros((2, len(level.sizes), dog_count), np.float32)
    stats[:, node_idx, level.dogs] = _unpack_gradients_and_weights(level.shares)
    return stats


def _node_index_per_dog(level: TreeLevel) -> np.ndarray:
    return np.repeat(np.arange(len(level.sizes)), level.sizes)


def _unpack_gradients_and_weights(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return shares >> 32, shares & 0xFFFFFFFF


def _build_shards(
    variants: DataFrame, order_by: Sequence[str], cohort: Cohort, cases: Sequence[Case]
) -> RDD:
    """Build a persisted RDD of (trait, first variant index, variant count, packed calls) tuples.

    Missing calls are imputed from the training dogs.
    """
    spark = variants.sparkSession
    shard_width = TILE_VARIANTS.of(variants.sparkSession)
    feature_counts = _max_features_by_trait(
        (case.key["trait"], case.feature_count) for case in cases
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        dogs = _order_training_dogs_first(cohort, rows["trait"][0].as_py())
        calls = to_call_matrix(rows["dosages"], dogs.slot).T
        packed = _pack_split_masks(
            Scaler.fit(calls[~dogs.is_test]).fill(calls)
        ).tobytes()
        first = rows["place"][0].as_py() - 1
        return pa.table(
            {
                "trait": rows["trait"][:1],
                "first": [first],
                "width": [len(rows)],
                "calls": [packed],
            }
        )

    *shard_offsets, n_shards = accumulate(
        (math.ceil(n / shard_width) for n in feature_counts.values()), initial=0
    )
    n_tasks = _choose_task_count(n_shards, spark.sparkContext.defaultParallelism)
    ranked = with_rank(
        variants.filter(col("trait").isin(list(feature_counts))), ["trait"], order_by
    )
    # Shard IDs are contiguous, so a trait with many variants is spread across all partitions.
    trait_position = array_position(lit(list(feature_counts)), col("trait")).cast("int")
    shard_id = expr(f"(place - 1) div {shard_width}") + element_at(
        lit(shard_offsets), trait_position
    )
    grouped = (
        ranked.withColumn("shard", shard_id.cast("int"))
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
    )
    shards = cut(
        grouped.applyInArrow(
            pack_shard, "trait string, first bigint, width bigint, calls binary"
        )
    )
    return shards.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)


def _max_features_by_trait(counts: Iterable[tuple[str, int]]) -> dict[str, int]:
    """Return the maximum feature count for each trait."""
    return dict(sorted(counts))


def _persist_leading_shards(shards: RDD, feature_counts: dict[str, int]) -> RDD:
    """Persist a separate RDD of the shards that hold each trait's first ``feature_counts[trait]`` variants."""
    return shards.filter(
        lambda shard: shard[1] < feature_counts.get(shard[0], 0)
    ).persist(StorageLevel.MEMORY_AND_DISK)


def _choose_task_count(shards: int, cores: int) -> int:
    """Choose a small task count, since every pass incurs task startup overhead.

    The count is a multiple of ``cores`` to keep every core busy, capped at the number of shards.
    """
    return min(shards, cores * math.ceil(shards / (cores * _SHARDS_PER_TASK)))


def _order_training_dogs_first(cohort: Cohort, trait: str) -> np.recarray:
    """Return the trait's dogs with training dogs first, so sums can skip the test dogs' mask bytes."""
    dogs = cohort.value[trait]
    return dogs[dogs.is_test.argsort(stable=True)]


def _build_prediction_table(
    case: Case, model: str, cohort: Cohort, probability: np.ndarray
) -> pa.Table:
    dogs = _order_training_dogs_first(cohort, case.key["trait"])
    test_idx = np.flatnonzero(dogs.is_test)
    key_columns = {
        name: pa.repeat(value, len(test_idx))
        for name, value in (case.key | {"model": model}).items()
    }
    predictions = {
        "example_id": dogs.slot[test_idx],
        "label": dogs.label[test_idx],
        "probability": probability[test_idx],
    }
    return pa.table(key_columns | predictions)
