"""Test that every corpus pipeline stage is applied and handles edge-case and empty input."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from coatcast.llm.documents import read_corpus
from coatcast.llm.queries import PIECE_MODEL_FILE, quality_scores
from coatcast.llm.tokenizing import read_vocabulary_file
from coatcast.operators.checkpoints import cut
from tests.llm.corpora import sort_rows, collect_sorted_tuples
from tests.llm.test_exact_dedup import group_duplicates
from tests.llm.test_simhash import fingerprint, expected_component_ids


def test_each_stage_processes_previous_stage_output(spark, data_folder):
    input_path = str(data_folder / "sf0.001")
    results = [read_corpus(spark, input_path)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        results.append(cut(stage(spark, results[-1], input_path), columnar=True))
    assert all(result.dtypes == results[0].dtypes for result in results)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        sorted(collect_sorted_tuples(result)) for result in results
    )

    predictions = dict(
        collect_sorted_tuples(quality_scores(spark, input_path), "doc_id", "predicted")
    )
    assert filtered == [row for row in raw if predictions[row[0]]]
    assert exact_deduped == [group[0] for group in group_duplicates(filtered)]
    assert near_deduped == [
        exact_deduped[component_id]
        for component_id in sorted(
            set(expected_component_ids([fingerprint(r[1]) for r in exact_deduped]))
        )
    ]
    assert len(raw) > len(filtered) > len(exact_deduped)
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)

    encode = SentencePieceProcessor(
        model_proto=read_vocabulary_file(PIECE_MODEL_FILE)
    ).encode
    actual = collect_sorted_tuples(
        corpus_pipeline.run(spark, input_path), "doc_id", "ids"
    )
    assert actual == sort_rows((row[0], encode(row[1])) for row in mixed)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, data_folder, docs, no_docs, name, stage
):
    input_path = str(data_folder / "sf0.001")
    result = cut(stage(spark, docs, input_path), columnar=True)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert collect_sorted_tuples(result, "doc_id") == collect_sorted_tuples(
            docs, "doc_id"
        )
    else:
        assert result.columns == docs.columns and set() < set(
            collect_sorted_tuples(result)
        ) <= set(collect_sorted_tuples(docs))
    assert cut(stage(spark, no_docs, input_path), columnar=True).isEmpty()
