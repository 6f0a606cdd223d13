"""Distributed training of linear classifiers on any number of dogs, and scoring with the saved weights."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    count,
    expr,
    inline,
    lit,
    posexplode,
)

from coatcast.functions.calls import to_call_matrix
from coatcast.functions.columns import canonical_variant_id, collect_sorted
from coatcast.models.classifiers import Linear
from coatcast.models.newton import Descent
from coatcast.models.preparation import Scaler, collect_scalers, scale_examples
from coatcast.operators.checkpoints import collect_bounded, collect_records, cut
from coatcast.operators.partitioning import with_join_hint, skew_aware_join
from coatcast.operators.reshape import split_batches_by_trait

_WEIGHT_SCHEMA = pa.schema(
    {
        "trait": pa.string(),
        "position": pa.int32(),
        "weight": pa.float64(),
        "intercept": pa.float64(),
    }
)


def fit_linear_models(
    examples: DataFrame, statistics: DataFrame, classifier: Linear
) -> DataFrame:
    """Fit one model per trait and add ``weight`` and ``intercept`` to the checkpointed feature ``statistics``.

    Each pass over the training rows covers all traits. Gradients and Hessians are aggregated per
    partition, so a trait may have any number of rows. Raises ValueError if the Hessians are too
    large to collect.
    """
    spark = examples.sparkSession
    weights_by_trait = _fit_all_traits(
        examples.where("NOT is_test"), collect_scalers(statistics), classifier
    )
    records = [
        {
            "trait": trait,
            "position": position,
            "weight": weight,
            "intercept": weights[-1],
        }
        for trait, weights in weights_by_trait.items()
        for position, weight in enumerate(weights[:-1])
    ]
    # Safe to broadcast: there is one weight per statistics row, and those already passed the collect limit.
    weights = broadcast(
        spark.createDataFrame(pa.Table.from_pylist(records, _WEIGHT_SCHEMA))
    )
    return statistics.join(weights, ["trait", "position"])


def compute_hinge_objective(
    examples: DataFrame, models: DataFrame, c: float
) -> DataFrame:
    """Compute each trait's objective: half the sum of squared weights plus ``c`` times the training hinge loss."""
    weights = models.groupBy("trait", "intercept").agg(
        collect_sorted("weight", "position").alias("weights"),
        expr("sum(weight * weight) / 2 AS penalty"),
    )
    joined = skew_aware_join(
        scale_examples(examples.where("NOT is_test"), models),
        weights,
        ["trait"],
        "example_id",
    )
    score_sql = "aggregate(zip_with(features, weights, (x, w) -> x * w), intercept, (sum, term) -> sum + term)"
    loss = expr(f"sum(greatest(0, 1 - (2 * label - 1) * {score_sql}))")
    return joined.groupBy("trait").agg((F.max("penalty") + c * loss).alias("cost"))


def compute_marker_effects(models: DataFrame, panel: DataFrame) -> DataFrame:
    """Convert saved models to the lookup table of chip marker effects that :func:`score_calls` joins.

    A trait's ``baseline`` is its score with every feature imputed. Each call adds ``slope`` times
    its dosage minus the fill value. The slope is null if the trait's model does not use the marker.
    """
    baselines = models.groupBy("trait").agg(
        count("*").alias("feature_count"),
        expr(
            "max(intercept) + sum(weight * (fill_value - train_mean) / divisor) AS baseline"
        ),
    )
    baseline_records = collect_records(baselines, "models")
    baseline_arrays = [
        lit([record[name] for record in baseline_records])
        .cast(f"array<{dtype}>")
        .alias(name)
        for name, dtype in baselines.dtypes
    ]
    features = panel.groupBy(canonical_variant_id().alias("feature")).agg(
        F.min("marker_id").alias("marker_id")
    )
    slopes = models.join(features, "feature").selectExpr(
        "trait", "marker_id", "weight / divisor AS slope", "fill_value"
    )
    marker_trait_pairs = panel.select("marker_id", inline(arrays_zip(*baseline_arrays)))
    return with_join_hint(
        marker_trait_pairs.join(slopes, ["trait", "marker_id"], "left")
    )


def score_calls(
    calls: DataFrame, effects: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_filled`` and ``probability`` per sample and trait.

    Expects one current call per sample and marker.
    """
    score_sql = "max(baseline) + ifnull(sum(slope * (dosage - fill_value)), 0)"
    return (
        calls.join(effects, "marker_id")
        .groupBy(*sample_keys, "trait")
        .agg(
            expr("max(feature_count) - count(slope * dosage) AS n_filled"),
            expr(f"1 / (1 + exp(-({score_sql}))) AS probability"),
        )
    )


def _fit_all_traits(
    training: DataFrame, scalers: dict[str, Scaler], classifier: Linear
) -> dict[str, np.ndarray]:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trait, rows in split_batches_by_trait(batches, scalers):
            block = np.column_stack(
                [
                    rows["label"].to_numpy().astype(np.uint8),
                    to_call_matrix(rows["features"]),
                ]
            )
            yield pa.record_batch({"trait": [trait], "block": [block.tobytes()]})

    blocks = cut(
        training.select("trait", "label", "features").mapInArrow(
            pack_blocks, "trait string, block binary"
        )
    )
    solvers = {
        trait: Descent(classifier.loss, classifier.c, len(scaler.divisor))
        for trait, scaler in scalers.items()
    }
    while active_solvers := {
        trait: solver for trait, solver in solvers.items() if not solver.finished
    }:
        totals = collect_bounded(
            _sum_over_blocks(blocks, active_solvers, scalers), "gradient entries"
        )
        for trait, trait_totals in totals.sort_by("pos").to_pandas().groupby("trait"):
            active_solvers[trait].advance(trait_totals["total"].to_numpy())
    return {trait: solver.weights for trait, solver in solvers.items()}


def _sum_over_blocks(
    blocks: DataFrame, solvers: dict[str, Descent], scalers: dict[str, Scaler]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for trait, rows in split_batches_by_trait(batches, solvers):
            for packed in rows["block"].to_pylist():
                block = np.frombuffer(packed, np.uint8).reshape(
                    -1, len(solvers[trait].weights)
                )
                sums = solvers[trait].sums(
                    scalers[trait].scale(block[:, 1:]), block[:, 0]
                )
                totals[trait] = totals.get(trait, 0) + sums
        for trait, sums in totals.items():
            yield pa.record_batch({"trait": [trait], "sums": [sums]})

    entries = blocks.mapInArrow(
        sum_partition, "trait string, sums array<double>"
    ).select("trait", posexplode("sums"))
    return entries.groupBy("trait", "pos").agg(F.sum("col").alias("total"))
