"""Test source mixing against iterative budget redistribution, and check its sampling properties."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import desc, expr

from coatcast.llm.mixing import mix_sources, plan_mix
from coatcast.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import read_rows, records


def expected_source_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else budget_per_weight * weights[source]
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_matches_expected_mix(plan: list[dict], rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    assert sort_rows(
        (row["doc_id"], row["size"], row["source"]) for row in plan
    ) == sort_rows(doc_sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows, epochs = by_source[source], target // max(sizes[source], 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row["taken"] in (epochs * row["size"], min(epochs + 1, 2) * row["size"])
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_edge_case_mix_meets_targets_regardless_of_row_order(docs, either_plan):
    plan = records(plan_mix(docs, **MIX_CONFIG))
    assert_matches_expected_mix(plan, make_edge_case_documents())
    mixed_df = mix_sources(docs.orderBy(desc("text")), **MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    expected = [
        (row["doc_id"], row["source"]) for row in plan for _ in range(row["copies"])
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id", "source") == sort_rows(expected)


def test_report_covers_all_documents(spark, data_folder):
    plan_df = source_mix(spark, str(data_folder / "sf0.01"))
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(data_folder / "sf0.01", "documents")
    ]
    assert_matches_expected_mix(records(plan_df), rows)
    assert plan_df.schema[:5].simpleString() == (
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint>"
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = expr("array(4.0D, 1.0D, NULL)[doc_id % 3]")
    plan_df = plan_mix(docs, [1], budget_share=0.05, quality=quality).filter(
        "copies = 1"
    )
    sample_counts = Counter(
        doc_id % 3 for (doc_id,) in collect_sorted_tuples(plan_df, "doc_id")
    )
    assert (
        sample_counts.total() == 1500
        and sample_counts[2] == 0
        and 3.3 < sample_counts[0] / sample_counts[1] < 4.4
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_dataframe(
        spark, [(i, "two words", [None, "named", "other"][i % 3]) for i in range(30)]
    )
    plan_df = plan_mix(docs, {None: 3, "named": 1}, budget_share=1, max_epochs=1.5)
    assert collect_sorted_tuples(plan_df.groupBy("source").sum("taken")) == sort_rows(
        [(None, 30), ("named", 30), ("other", 0)]
    )
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, [1, -1])


def test_empty_input_returns_empty_output(no_docs):
    assert (
        plan_mix(no_docs, **MIX_CONFIG).isEmpty()
        and mix_sources(no_docs, **MIX_CONFIG).isEmpty()
    )
