"""Train/test splitting, and feature imputation and scaling based on training set statistics.

Examples are rows of ``trait``, ``example_id``, ``label``, ``is_test`` and a ``features`` array.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, md5, struct

from coatcast.functions.calls import MISSING, count_genotypes
from coatcast.functions.columns import collect_sorted
from coatcast.operators.association import LABEL_NAMES
from coatcast.operators.checkpoints import collect_bounded, cut
from coatcast.operators.partitioning import skew_aware_join
from coatcast.operators.ranking import with_rank
from coatcast.operators.scores import impute_counts
from coatcast.settings import SEED, TEST_PERCENT

_TEST_GROUPS = tuple(f"test_{label}" for label in LABEL_NAMES)


class Scaler(NamedTuple):
    """Per-feature fill value for missing dosages, and the mean and standard deviation after imputation."""

    fill_value: np.ndarray
    train_mean: np.ndarray
    divisor: np.ndarray

    @classmethod
    def fit(cls, training_calls: np.ndarray) -> "Scaler":
        """Fit a scaler within one task. See :func:`compute_feature_statistics` for the distributed equivalent."""
        counts = count_genotypes(training_calls.T)
        dosages = np.arange(3)
        modes = counts.argmax(axis=1)
        counts[np.arange(len(counts)), modes] += len(training_calls) - counts.sum(
            axis=1
        )
        mean = counts @ dosages / len(training_calls)
        std = np.sqrt(
            (counts * (dosages - mean[:, None]) ** 2).sum(axis=1) / len(training_calls)
        )
        return cls(modes, mean, np.where(std > 0, std, 1))

    def fill(self, calls: np.ndarray) -> np.ndarray:
        return np.where(calls == MISSING, self.fill_value.astype(np.uint8), calls)

    def scale(self, calls: np.ndarray) -> np.ndarray:
        centred = self.fill(calls) - self.train_mean
        return np.divide(centred, self.divisor, out=centred)


def with_holdout(examples: DataFrame, dog_id_col: str, tiebreak_col: str) -> DataFrame:
    """Flag a fifth of each trait's rows, rounded up, as ``is_test``.

    Rows are ordered by a hash of the dog ID, so the split is deterministic and independent of input
    order, and rows for the same dog stay adjacent.
    """
    hashed = examples.withColumn("digest", md5(concat(dog_id_col, lit(f":{SEED}"))))
    ranked = with_rank(hashed, ["trait"], ["digest", tiebreak_col])
    return ranked.selectExpr(
        *examples.columns, f"100 * (place - 1) < {TEST_PERCENT} * group_size AS is_test"
    )


def split_dogs(labelled: DataFrame) -> DataFrame:
    """Add ``is_test`` to each trait's labelled dogs and checkpoint the result."""
    return cut(with_holdout(labelled, "iid", "slot"))


def split_examples(examples: DataFrame) -> DataFrame:
    """Add ``is_test`` to examples read from dataset files and checkpoint the result."""
    return cut(with_holdout(examples, "dog_id", "example_id"))


def compute_feature_counts(examples: DataFrame) -> DataFrame:
    """Compute imputed label-by-dosage contingency tables per trait and feature ``position``.

    Training rows are counted in ``control_0`` to ``case_2`` and determine the ``fill_value``. Test
    rows are counted in matching columns prefixed with ``test_``.
    """
    levels = (0, 1, 2, "missing")
    cell_names = [
        f"{group}_{level}"
        for group in (*LABEL_NAMES, *_TEST_GROUPS)
        for level in levels
    ]
    cell_counts = (
        examples.selectExpr(
            "trait",
            "8 * int(is_test) + 4 * label AS first_cell",
            "posexplode(features) AS (position, dosage)",
        )
        .groupBy(
            "trait", "position", expr(f"first_cell + ifnull(dosage, {MISSING}) AS cell")
        )
        .count()
    )
    pivot_exprs = [
        expr(f"sum(if(cell = {cell}, count, 0)) AS {name}")
        for cell, name in enumerate(cell_names)
    ]
    return impute_counts(
        cell_counts.groupBy("trait", "position").agg(*pivot_exprs), _TEST_GROUPS
    ).where("n_dogs > 0")


def compute_feature_statistics(examples: DataFrame) -> DataFrame:
    """Extend :func:`compute_feature_counts` with ``train_mean``, ``divisor`` and ``test_square_sum``.

    ``test_square_sum`` is the sum of squares of the scaled test values.
    """

    def sum_of_squares_sql(prefix: str) -> str:
        terms = (
            f"({prefix}control_{d} + {prefix}case_{d}) * pow({d} - train_mean, 2)"
            for d in range(3)
        )
        return f"({' + '.join(terms)})"

    return (
        compute_feature_counts(examples)
        .selectExpr(
            "*",
            "(control_1 + case_1 + 2 * (control_2 + case_2)) / n_dogs AS train_mean",
        )
        .selectExpr(
            "*",
            f"ifnull(nullif(sqrt({sum_of_squares_sql('')} / n_dogs), 0), 1) AS divisor",
        )
        .selectExpr(
            "*", f"{sum_of_squares_sql('test_')} / pow(divisor, 2) AS test_square_sum"
        )
    )


def collect_scalers(statistics: DataFrame) -> dict[str, Scaler]:
    """Collect :func:`compute_feature_statistics` into one scaler per trait, with one array entry per feature."""
    scaler_params = statistics.select("trait", "position", *Scaler._fields)
    table = (
        collect_bounded(scaler_params, "feature statistics")
        .sort_by("position")
        .to_pandas()
    )
    return {
        trait: Scaler(*(group[name].to_numpy() for name in Scaler._fields))
        for trait, group in table.groupby("trait")
    }


def scale_examples(examples: DataFrame, statistics: DataFrame) -> DataFrame:
    """Impute and standardise the ``features`` of each example."""
    scalers = statistics.groupBy("trait").agg(
        collect_sorted(struct(*Scaler._fields), "position").alias("scalers")
    )
    scale_sql = """zip_with(features, scalers, (dosage, scaler) ->
        (ifnull(dosage, scaler.fill_value) - scaler.train_mean) / scaler.divisor)"""
    joined = skew_aware_join(examples, scalers, ["trait"], "example_id")
    return joined.withColumn("features", expr(scale_sql)).drop("scalers")
