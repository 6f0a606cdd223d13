"""Test exact deduplication against a reference that groups directly by normalised text."""

import re
from collections import defaultdict

import duckdb

from coatcast.llm import exact_dedup
from coatcast.llm.exact_dedup import (
    collapse_spaces,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from coatcast.llm.queries import exact_copies
from coatcast.llm.queries_sql import EXACT_COPIES
from tests.llm.corpora import (
    by_id,
    make_dataframe,
    make_edge_case_documents,
    sort_rows,
    collect_sorted_tuples,
)


def group_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=by_id):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return list(groups.values())


def test_edge_case_rows_are_grouped_by_normalised_text(docs, either_plan):
    groups = group_duplicates(make_edge_case_documents())
    expected = [
        (row[0], group[0][0], len(group), i == 0)
        for group in groups
        for i, row in enumerate(group)
    ]
    assert collect_sorted_tuples(find_exact_duplicates(docs)) == sort_rows(expected)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "source"
    ) == sort_rows(group[0] for group in groups)


def test_only_texts_with_the_same_length_and_prefix_are_hashed_in_full(spark):
    docs = make_dataframe(
        spark,
        [(1, "abcdef"), (2, "abcdeg"), (3, "xbcdef"), (4, "abcdefg"), (5, "abcdef")],
    )
    candidates_df = exact_dedup._find_candidate_ids(
        exact_dedup._compute_signatures(docs, collapse_spaces, 4)
    )
    assert collect_sorted_tuples(candidates_df) == [(1,), (2,), (5,)]
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, prefix_bytes=4).filter("NOT kept"),
        "doc_id",
        "keep_id",
    ) == [(5, 1)]


def test_rows_sharing_an_id_with_a_duplicate_keep_their_own_flag_and_passthrough_values(
    spark,
):
    docs = make_dataframe(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (2, "other"),
            (3, "alone!"),
            (None, "a\tb"),
            (None, "x"),
        ],
    )
    expected = [
        (1, 1, 3, True, "a b"),
        (2, 1, 3, False, "a  b"),
        (2, 2, 1, True, "other"),
        (3, 3, 1, True, "alone!"),
    ]
    expected += [(None, 1, 3, False, "a\tb"), (None, None, 1, True, "x")]
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, carried={"text": docs["text"]})
    ) == sort_rows(expected)


def test_empty_input_returns_empty_output(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_report_matches_reference_sql(spark, data_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_folder / "sf0.01/documents.parquet")
        ).create_view("documents")
        expected = connection.sql(EXACT_COPIES)
        actual = exact_copies(spark, str(data_folder / "sf0.01"))
        assert actual.columns == expected.columns and collect_sorted_tuples(
            actual
        ) == sort_rows(expected.fetchall())
