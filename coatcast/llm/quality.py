"""A k-nearest-neighbours (k-NN) classifier for document quality.

A latent semantic space is fitted from the top singular vectors of the term vectors of a bounded
labelled sample. The sample's embeddings are broadcast. Each document is then scored by an exact,
blockwise search over all of them, in a single pass without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from coatcast.llm.batches import to_list_array, slice_by_size, make_text_udf
from coatcast.llm.documents import whole_text
from coatcast.llm.text_features import DIMENSIONS, compute_term_vectors
from coatcast.settings import SEED

MAX_EXAMPLES = 8192
LATENT_DIMENSIONS = 48
NEIGHBOURS = 9
THRESHOLD = 0.3

# A neighbour's weight decays by a factor of e for each such drop in cosine similarity from the nearest neighbour's.
_TEMPERATURE = 0.03

# Bytes of text vectorised per batch, and cosine similarities held in memory per block.
_BATCH_BYTES, _BLOCK_CELLS = 1 << 20, 1 << 19

# Decimal precision for comparing similarities, since floating-point sums vary with a row's position in a block.
_DECIMALS = 10


class QualityModel(NamedTuple):
    """The latent ``basis``, with the unit ``vectors`` and ``labels`` of the training examples."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = LATENT_DIMENSIONS,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` documents are sampled by a hash of the id, which bounds the model's size.
    Null ids, other label values and ids with conflicting labels are ignored. Duplicate ids count once,
    using the lexicographically smallest text.
    """
    by_doc = (
        labels.filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
    )
    consistent_labels = by_doc.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    sample = consistent_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", whole_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def vectorise(batch: pa.Array) -> pa.Array:
        return to_list_array(
            DIMENSIONS * np.arange(len(batch) + 1),
            compute_term_vectors(batch).astype(np.float32).ravel(),
        )

    term_vectors = make_text_udf(vectorise, "array<float>", _BATCH_BYTES)("text").alias(
        "terms"
    )
    table = examples.select("doc_id", "label", term_vectors).toArrow().sort_by("doc_id")
    matrix = (
        table["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
        .astype(float)
    )
    basis = (
        np.linalg.eigh(matrix.T @ matrix)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(matrix))]
        .copy()
    )
    return QualityModel(
        basis, _normalise_rows(matrix @ basis), table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    num_neighbours: int = NEIGHBOURS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least ``threshold``, else 0.

    The score is the similarity-weighted mean label of the nearest examples, including any tied with
    the k-th neighbour. It depends only on the full text, so duplicate rows and null ids pass through.
    Null text is treated as empty. A text with no similar example gets the mean training label, and
    every text scores 0.5 if the model has no examples. Existing columns with either output name are
    overwritten, and empty input returns an empty result.
    """
    scored = docs.withColumn("score", _score(docs.sparkSession, model, num_neighbours))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_good_quality(
    docs: DataFrame,
    model: QualityModel,
    num_neighbours: int = NEIGHBOURS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to the rows for which :func:`score_quality` predicts 1, leaving their columns unchanged."""
    return docs.filter(_score(docs.sparkSession, model, num_neighbours) >= threshold)


def predict_knn_scores(
    model: QualityModel, term_vectors: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted k-NN score of each term vector."""
    if not len(model.labels):
        return np.full(len(term_vectors), 0.5)
    queries = _normalise_rows(term_vectors @ model.basis)
    scores = np.full(len(term_vectors), model.labels.mean())
    num_neighbours = min(num_neighbours, len(model.labels))
    for block in slice_by_size(np.full(len(queries), len(model.labels)), _BLOCK_CELLS):
        similarities = queries[block] @ model.vectors.T
        top_k = np.partition(similarities, -num_neighbours, axis=1)[:, -num_neighbours:]
        min_similarity = np.maximum(
            top_k.min(axis=1, keepdims=True) - 10.0**-_DECIMALS, 10.0**-_DECIMALS
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= min_similarity), len(model.labels)
        )
        weights = np.exp(
            (similarities[rows, neighbours] - top_k.max(axis=1)[rows]) / _TEMPERATURE
        )
        total, positive = (
            np.bincount(rows, w, len(similarities))
            for w in (weights, weights * model.labels[neighbours])
        )
        np.divide(positive, total, out=scores[block], where=total > 0)
    return scores.round(_DECIMALS)


def _score(spark: SparkSession, model: QualityModel, num_neighbours: int) -> Column:
    model_bc = spark.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            predict_knn_scores(
                QualityModel(*model_bc.value),
                compute_term_vectors(texts),
                num_neighbours,
            )
        )

    return make_text_udf(score_batch, "double", _BATCH_BYTES)(whole_text())


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(
        matrix, norms, out=np.zeros_like(matrix), where=norms > 10.0**-_DECIMALS
    )
