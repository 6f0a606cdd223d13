"""Tests for the quality classifier: held-out accuracy, and k-NN scores against a brute-force neighbour search."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from coatcast.llm.quality import (
    QualityModel,
    fit_quality_model,
    keep_good_quality,
    score_quality,
    predict_knn_scores,
)
from coatcast.llm.queries import quality_scores
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows, records


def make_labelled_text(seed: int) -> tuple[str, int]:
    """Return generated prose with label 1, or one of three deliberately corrupted variants with label 0."""
    words = generate_text(seed, 30 + seed % 200).split(" ")
    corrupted = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(sorted(words[:4] * 40)),
    ]
    return (
        (corrupted[seed % 8], 0) if seed % 8 < len(corrupted) else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs = make_dataframe(
        spark, [(i, make_labelled_text(i)[0]) for i in [*range(150), 3]] + [(None, "x")]
    )
    labels = [(i, make_labelled_text(i)[1]) for i in range(150)] + [
        (None, 1),
        (4, None),
        (5, 0),
        (6, 7),
        (999, 1),
    ]
    return fit_quality_model(
        docs,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=100,
    )


def test_filter_keeps_only_high_quality_unseen_documents(spark, model):
    docs = make_dataframe(
        spark, [(i, make_labelled_text(i)[0]) for i in range(1000, 1200)]
    )
    filtered_df = keep_good_quality(docs, model)
    assert len(model.labels) == 100 and filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (i,) for i in range(1000, 1200) if make_labelled_text(i)[1]
    ]


def test_knn_scores_match_brute_force_including_ties():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 3)).repeat(2, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = QualityModel(np.eye(3), vectors, rng.integers(2, size=3000))
    queries = rng.normal(size=(400, 3))
    for query, score in zip(queries, predict_knn_scores(model, queries, 5)):
        cosines = vectors @ query / np.linalg.norm(query)
        nearest = np.argsort(-cosines)[:6]
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=np.exp(cosines[nearest] / 0.03))
        )
    assert predict_knn_scores(model, np.zeros((1, 3)), 5) == pytest.approx(
        model.labels.mean()
    )


def test_edge_case_scores_depend_only_on_text(docs, model):
    scored = collect_sorted_tuples(
        score_quality(docs, model), "doc_id", "text", "score", "predicted"
    )
    assert [row[:2] for row in scored] == sort_rows(
        row[:2] for row in make_edge_case_documents()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    rescored = collect_sorted_tuples(
        score_quality(docs.orderBy("text").coalesce(1), model),
        "doc_id",
        "text",
        "score",
        "predicted",
    )
    assert rescored == scored
    assert len({(text or "", score) for _, text, score, _ in scored}) == len(
        {row[1] or "" for row in scored}
    )


def test_untrained_model_keeps_all_documents(spark, docs, no_docs, model):
    untrained = fit_quality_model(
        no_docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert set(
        collect_sorted_tuples(score_quality(docs, untrained), "score", "predicted")
    ) == {(0.5, 1)}
    assert score_quality(no_docs, model).collect() == []


def test_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_folder, tmp_path
):
    source = data_folder / "sf0.01"
    rows = {row["doc_id"]: row for row in records(quality_scores(spark, str(source)))}
    assert len(rows) == len(read_rows(source, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    held_out = {
        row["doc_id"]: row["quality"]
        for row in read_rows(source, "labels")
        if rows[row["doc_id"]]["held_out"]
    }
    assert (
        np.mean(
            [rows[doc_id]["predicted"] == label for doc_id, label in held_out.items()]
        )
        > 0.97
    )

    flipped = when(col("doc_id").isin(*held_out), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = spark.read.parquet(str(source / "labels.parquet")).withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(source / "documents.parquet")
    assert {
        row["doc_id"]: row for row in records(quality_scores(spark, str(tmp_path)))
    } == rows
