"""Compute variant importance by fitting one entropy-based decision tree per trait.

Variants far outnumber dogs, so training is parallelised over variants, and the only shared state is
each dog's active leaf. At each level, every task emits its best candidate split per leaf, and an
aggregation selects the global best. All traits are processed in the same pass.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coatcast.functions.calls import to_call_matrix, impute_with_mode
from coatcast.operators.checkpoints import collect_records
from coatcast.operators.cohort import Cohort, traits_with_both_labels
from coatcast.operators.partitioning import find_skewed_groups, with_join_hint
from coatcast.operators.reshape import split_batches_by_trait, variants_per_task

MAX_DEPTH = 32

_IMPORTANCE_SCHEMA = pa.schema(
    {"trait": pa.string(), "variant_no": pa.int64(), "ig": pa.float64()}
)


class _Tree:
    """Tree training state: each dog's active ``leaf`` (-1 once terminal) and the information gain per variant."""

    def __init__(self, labels: np.ndarray):
        self.labels = labels
        self.leaf = np.zeros(len(labels), np.int64)
        self.gains = Counter()
        self.depth = 0

    @property
    def growing(self) -> bool:
        return self.depth < MAX_DEPTH and bool((self.leaf >= 0).any())

    def split(self, splits: list[dict]) -> None:
        """Apply one split per leaf. Pure leaves and leaves without a split become terminal."""
        leaf_ids = np.full(len(self.labels), -1)
        for index, split in enumerate(sorted(splits, key=lambda split: split["leaf"])):
            self.gains[split["variant_no"]] += split["gain"]
            leaf_ids[self.leaf == split["leaf"]] = 2 * index + np.frombuffer(
                split["above"], bool
            )
        impure_leaves = np.intersect1d(
            leaf_ids[self.labels == 0], leaf_ids[self.labels == 1]
        )
        self.leaf = np.where(np.isin(leaf_ids, impure_leaves), leaf_ids, -1)
        self.depth += 1

    def shares(self, trait: str) -> list[dict]:
        total = sum(self.gains.values())
        return [
            {"trait": trait, "variant_no": variant_no, "ig": gain / total}
            for variant_no, gain in (+self.gains).items()
        ]


def with_tree_importance(variants: DataFrame, cohort: Cohort) -> DataFrame:
    """Add ``ig``, each variant's fraction of the total information gain in the tree for its ``trait``.

    Missing calls are imputed with the mode. ``variants`` is read once per level, so it should be
    checkpointed. If each trait's variants fit in a single task, the per-level passes are skipped.
    """
    traits = traits_with_both_labels(cohort)
    variants = variants.filter(col("trait").isin(traits))
    calls = variants.select("trait", "variant_no", "dosages")
    fits_in_task = (
        find_skewed_groups(calls, ["trait"], variants_per_task(calls, cohort)) is None
    )
    importances = (
        _grow_in_tasks(calls, cohort)
        if fits_in_task
        else _grow_by_levels(calls, cohort, traits)
    )
    return variants.join(
        with_join_hint(importances), ["trait", "variant_no"], "left"
    ).fillna({"ig": 0.0})


def _grow_by_levels(
    variants: DataFrame, cohort: Cohort, traits: list[str]
) -> DataFrame:
    spark = variants.sparkSession
    trees = {trait: _Tree(cohort.value[trait].label) for trait in traits}
    while leaves_by_trait := {
        trait: tree.leaf for trait, tree in trees.items() if tree.growing
    }:
        splits = collect_records(
            _find_level_splits(variants, cohort, leaves_by_trait), "tree splits"
        )
        for trait in leaves_by_trait:
            trees[trait].split([split for split in splits if split["trait"] == trait])
    importances = [
        record for trait, tree in trees.items() for record in tree.shares(trait)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(importances, _IMPORTANCE_SCHEMA))


def _find_level_splits(
    variants: DataFrame, cohort: Cohort, leaves_by_trait: dict[str, np.ndarray]
) -> DataFrame:
    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trait, batch in split_batches_by_trait(batches, leaves_by_trait):
            dogs = cohort.value[trait]
            if splits := _find_best_splits(
                *_get_imputed_calls(batch, dogs), dogs.label, leaves_by_trait[trait]
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"trait": trait} | split for split in splits]
                )

    schema = "trait string, leaf bigint, gain double, variant_no bigint, above binary"
    best_split = expr(
        "min_by(struct(gain, variant_no, above), struct(-gain, variant_no)) AS best"
    )
    return (
        variants.mapInArrow(find_candidates, schema)
        .groupBy("trait", "leaf")
        .agg(best_split)
        .select("trait", "leaf", "best.*")
    )


def _grow_in_tasks(variants: DataFrame, cohort: Cohort) -> DataFrame:
    def fit_tree(table: pa.Table) -> pa.Table:
        trait = table["trait"][0].as_py()
        dogs = cohort.value[trait]
        variant_nos, calls = _get_imputed_calls(table, dogs)
        tree = _Tree(dogs.label)
        while tree.growing:
            tree.split(_find_best_splits(variant_nos, calls, dogs.label, tree.leaf))
        return pa.Table.from_pylist(tree.shares(trait), _IMPORTANCE_SCHEMA)

    return variants.groupBy("trait").applyInArrow(
        fit_tree, "trait string, variant_no bigint, ig double"
    )


def _get_imputed_calls(
    variants: pa.Table | pa.RecordBatch, dogs: np.recarray
) -> tuple[np.ndarray, np.ndarray]:
    variants = variants.sort_by("variant_no")
    return (
        variants["variant_no"].to_numpy(),
        impute_with_mode(to_call_matrix(variants["dosages"], dogs.slot))[0],
    )


def _find_best_splits(
    variant_nos: np.ndarray, calls: np.ndarray, labels: np.ndarray, leaf_ids: np.ndarray
) -> list[dict]:
    """Find the best variant and dosage threshold for each active leaf. Ties go to the first variant."""
    counts = np.arange(len(labels) + 1)
    x_log_x = counts * np.log(np.maximum(counts, 1))

    def weighted_entropy(n_dogs: np.ndarray, n_cases: np.ndarray) -> np.ndarray:
        return x_log_x[n_dogs] - x_log_x[n_cases] - x_log_x[n_dogs - n_cases]

    splits = []
    for leaf_id in np.unique(leaf_ids[leaf_ids >= 0]).tolist():
        is_case = labels[leaf_ids == leaf_id] == 1
        is_above = (calls[:, None, leaf_ids == leaf_id] > np.uint8([[0], [1]])).reshape(
            -1, len(is_case)
        )
        n_dogs, n_cases = is_above.sum(axis=1), is_above[:, is_case].sum(axis=1)
        child_entropy = weighted_entropy(n_dogs, n_cases) + weighted_entropy(
            len(is_case) - n_dogs, is_case.sum() - n_cases
        )
        gain = np.maximum(
            weighted_entropy(len(is_case), is_case.sum()) - child_entropy, 0
        ).round(10)
        gain[(n_dogs == 0) | (n_dogs == len(is_case))] = -1
        best_index = gain.argmax()
        if gain[best_index] >= 0:
            best_split = {
                "gain": float(gain[best_index]),
                "variant_no": int(variant_nos[best_index // 2]),
            }
            splits.append(
                {"leaf": leaf_id, **best_split, "above": is_above[best_index].tobytes()}
            )
    return splits
