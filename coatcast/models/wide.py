"""Linear models and neural networks that scale to any number of variants.

Both start with weighted sums of the features, and their weight updates lie in the span of the training
dogs' feature vectors. For a fixed set of dogs they therefore need only the Gram matrix, plus, for a
network, the pre-activations from its random initial weights. Both are additive over variants. Variant
shards are condensed to at most one column per dog and merged in a tree reduction. Fitting on the result
is equivalent to fitting on the original variants, and neither row size nor model size grows with the
variant count.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coatcast.functions.calls import slice_by_call_count, to_call_matrix
from coatcast.functions.distributions import uniform_hash
from coatcast.models.cases import Case, rows_of_cases
from coatcast.models.classifiers import Linear, Net
from coatcast.models.newton import condense, linear_scores, sigmoid
from coatcast.models.preparation import Scaler
from coatcast.operators.cohort import Cohort
from coatcast.operators.frames import build_output_schema
from coatcast.operators.partitioning import assign_shard
from coatcast.operators.reshape import variants_per_task
from coatcast.settings import SEED

# Gradient descent settings for networks: learning rate, momentum and L2 penalty (on half the squared weights).
_STEP, _MOMENTUM, _PENALTY = 0.1, 0.9, 0.02

# Early stopping: a network has converged once its penalised loss varies by at most _TOLERANCE over _PATIENCE epochs.
_PATIENCE, _TOLERANCE = 10, 1e-3


def predict_condensed(
    variants: DataFrame,
    cohort: Cohort,
    keys: Sequence[str],
    cases: Sequence[Case],
    classifiers: Mapping[str, Linear | Net],
) -> DataFrame:
    """Fit each case on its variants and return ``label``, ``probability`` and log-odds ``score`` for its test dogs."""
    cases = sorted(
        (case for case in cases if not case.skip_reason),
        key=lambda case: -case.feature_count,
    )
    hidden_units = max(
        (clf.hidden[0] for clf in classifiers.values() if isinstance(clf, Net)),
        default=0,
    )

    def fit_and_score(parts: pa.Table) -> pa.Table:
        dogs, features, projections = _merge_parts(parts, cohort, hidden_units)
        labels = dogs.label[~dogs.is_test]
        test_dogs = dogs[dogs.is_test]
        tables = []
        for model, classifier in classifiers.items():
            if isinstance(classifier, Net):
                feature_count = cases[parts["case_no"][0].as_py()].feature_count
                scores = train_and_score_network(
                    classifier, features, projections, feature_count, labels
                )
            else:
                scores = linear_scores(classifier.loss, classifier.c, features, labels)
            columns = {name: pa.repeat(parts[name][0], len(test_dogs)) for name in keys}
            columns |= {
                "model": [model] * len(test_dogs),
                "example_id": test_dogs.slot,
                "label": test_dogs.label,
            }
            tables.append(
                pa.table(columns | {"probability": sigmoid(scores), "score": scores})
            )
        return pa.concat_tables(tables)

    schema = build_output_schema(
        variants,
        keys,
        "model string, example_id bigint, label int, probability double, score double",
    )
    parts = _build_condensed_parts(
        variants, cohort, keys, cases if classifiers else [], hidden_units
    )
    return (
        parts.repartitionById(max(1, len(cases)), "case_no")
        .groupBy("case_no")
        .applyInArrow(fit_and_score, schema)
    )


def train_and_score_network(
    net: Net,
    features: np.ndarray,
    projections: np.ndarray,
    n_inputs: int,
    labels: np.ndarray,
) -> np.ndarray:
    """Train on the first ``len(labels)`` rows and return log-odds for the remaining rows.

    The first layer's weights are a decaying multiple of the random initial weights that produced
    ``projections``, plus the learned updates. Only the updates are stored, in the basis of the
    condensed ``features``.
    """
    rng = np.random.default_rng(SEED)
    n_train = len(labels)
    initial_z = projections[:, : net.hidden[0]] * math.sqrt(
        6 / (n_inputs + net.hidden[0])
    )
    weights = [np.zeros((features.shape[1], net.hidden[0]))]
    weights += [
        rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
        for shape in pairwise([*net.hidden, 1])
    ]
    biases = [np.zeros(weight.shape[1]) for weight in weights]
    init_scale = np.ones(1)
    parameters = [*weights, *biases, init_scale]
    losses = []
    velocities = [np.zeros_like(parameter) for parameter in parameters]

    def forward(rows: slice) -> tuple[list[np.ndarray], np.ndarray]:
        activations = [features[rows]]
        z = features[rows] @ weights[0] + biases[0] + init_scale * initial_z[rows]
        for weight, bias in zip(weights[1:], biases[1:]):
            activations.append(np.maximum(z, 0))
            z = activations[-1] @ weight + bias
        return activations, z[:, 0]

    while len(losses) < net.passes and (
        len(losses) <= _PATIENCE or np.ptp(losses[-_PATIENCE - 1 :]) > _TOLERANCE
    ):
        activations, scores = forward(slice(n_train))
        squared_norm = sum(np.vdot(weight, weight) for weight in weights)
        losses.append(
            np.logaddexp(0, (1 - 2 * labels) * scores).mean()
            + _PENALTY * squared_norm / 2
        )
        errors = [(sigmoid(scores) - labels)[:, None] / n_train]
        for activation, weight in zip(activations[:0:-1], weights[:0:-1]):
            errors.insert(0, errors[0] @ weight.T * (activation > 0))
        gradients = [
            x.T @ error + _PENALTY * weight
            for x, error, weight in zip(activations, errors, weights)
        ]
        gradients += [*(error.sum(axis=0) for error in errors), _PENALTY * init_scale]
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity *= _MOMENTUM
            velocity -= _STEP * gradient
            parameter += velocity
    return forward(slice(n_train, None))[1]


def _build_condensed_parts(
    variants: DataFrame,
    cohort: Cohort,
    keys: Sequence[str],
    cases: list[Case],
    hidden_units: int,
) -> DataFrame:
    """Reduce each ``case_no`` to few enough ``condensed`` parts for one task to merge.

    Returns the variant rows uncondensed if every case already fits in one task.
    """

    def condense_shard(rows: pa.Table) -> pa.Table:
        _, features, projections = _merge_parts(rows, cohort, hidden_units)
        key_columns = {name: rows[name][:1] for name in (*keys, "case_no")} | {
            "part_no": rows["shard"][:1]
        }
        return pa.table(
            key_columns
            | {"condensed": [features.tobytes()], "first_sums": [projections.tobytes()]}
        )

    task_capacity = variants_per_task(variants, cohort)
    shard_counts = [math.ceil(case.feature_count / task_capacity) for case in cases]
    case_records = [
        case.key | {"case_no": i, "shards": shard_counts[i]}
        for i, case in enumerate(cases)
    ]
    rows = variants.select(*keys, "variant_no", "dosages")
    parts = rows_of_cases(
        rows, keys, case_records, case_no=pa.int32(), shards=pa.int32()
    )
    if max(shard_counts, default=1) == 1:
        return parts
    parts = parts.withColumn("shard", assign_shard("variant_no"))
    schema = build_output_schema(
        variants, keys, "case_no int, part_no int, condensed binary, first_sums binary"
    )
    # Condensed values are doubles, which take more memory than a call and its working copies.
    fan_in = max(
        2, task_capacity // (2 * max((case.row_count for case in cases), default=1))
    )
    while True:
        groups = parts.repartition(
            max(1, sum(shard_counts)), "case_no", "shard"
        ).groupBy("case_no", "shard")
        parts = groups.applyInArrow(condense_shard, schema).withColumn(
            "shard", expr(f"int(part_no div {fan_in})")
        )
        if (
            max(
                shard_counts := [math.ceil(count / fan_in) for count in shard_counts],
                default=1,
            )
            == 1
        ):
            return parts


def _merge_parts(
    rows: pa.Table, cohort: Cohort, hidden_units: int
) -> tuple[np.recarray, np.ndarray, np.ndarray]:
    """Merge variant rows or previously condensed parts.

    Returns the trait's dogs (training dogs first), their condensed features, and the projections of
    their scaled features onto the random initial weights.
    """
    dogs = cohort.value[rows["trait"][0].as_py()]
    dogs = dogs[dogs.is_test.argsort(stable=True)]
    projections = np.zeros((len(dogs), hidden_units))

    def iter_condensed_parts() -> Iterator[np.ndarray]:
        for i in rows["part_no"].to_numpy().argsort():
            projections[:] += np.frombuffer(rows["first_sums"][i].as_py()).reshape(
                projections.shape
            )
            yield np.frombuffer(rows["condensed"][i].as_buffer()).reshape(len(dogs), -1)

    def iter_scaled_variants() -> Iterator[np.ndarray]:
        sorted_rows = rows.sort_by("variant_no")
        for block in (
            sorted_rows[row_slice]
            for row_slice in slice_by_call_count(sorted_rows["dosages"])
        ):
            calls = to_call_matrix(block["dosages"], dogs.slot).T
            features = Scaler.fit(calls[~dogs.is_test]).scale(calls)
            initial_weights = (
                2
                * uniform_hash(
                    block["variant_no"].to_numpy()[:, None], np.arange(hidden_units)
                )
                - 1
            )
            projections[:] += features @ initial_weights
            yield features

    blocks = (
        iter_condensed_parts()
        if "condensed" in rows.column_names
        else iter_scaled_variants()
    )
    return dogs, condense(next(blocks), blocks), projections
