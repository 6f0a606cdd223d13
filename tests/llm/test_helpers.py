"""Test prefix sums, id range partitioning, Bloom filtering and connected components."""

import random
from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from coatcast.llm.components import connected_components
from coatcast.llm.ordering import IdRanges, with_prefix_sums
from coatcast.llm.screening import maybe_among, screened_out
from tests.llm.corpora import sort_rows, collect_sorted_tuples


def test_prefix_sums_accumulate_across_range_partitions_per_group(spark, either_plan):
    rows = [
        (["hot", "hot", None, str(i % 7)][i % 4], i, i * i % 11) for i in range(300)
    ]
    totals, expected = Counter(), []
    for group, i, amount in rows:
        expected.append((group, i, amount, totals[group]))
        totals[group] += amount
    df = spark.createDataFrame(rows, "group string, no long, amount long")
    assert collect_sorted_tuples(
        with_prefix_sums(df, ["group"], ["no"], before=col("amount"))
    ) == sort_rows(expected)


def test_id_ranges_are_bounded_and_independent_of_input_partitioning(spark):
    df = spark.range(-50, 150).selectExpr("id * id * id AS id", "36 AS size")
    ranges, repartitioned_ranges = (
        IdRanges(input_df, "id", col("size"), 1000)
        for input_df in (df, df.repartition(5))
    )
    assert (
        ranges.starts
        == repartitioned_ranges.starts
        == [i**3 for i in range(-50, 150, 10)]
    )
    partitioned_rows = (
        ranges.sort(df).select("id", "shard", spark_partition_id()).collect()
    )
    assert [tuple(row) for row in partitioned_rows] == [
        ((i - 50) ** 3, i // 10, i // 10) for i in range(200)
    ]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(2000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    assert set(collect_sorted_tuples(keys_df)) <= set(
        collect_sorted_tuples(maybe_among(df, keys_df, "id", words=1))
    )
    assert collect_sorted_tuples(
        maybe_among(df, keys_df, "id")
    ) == collect_sorted_tuples(keys_df)
    passed, rejected = (
        collect_sorted_tuples(filter_fn(df, keys_df, "id", words=4))
        for filter_fn in (maybe_among, screened_out)
    )
    assert rejected and sort_rows(passed + rejected) == collect_sorted_tuples(df)


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(100)),
        *((900, node) for node in range(500, 600)),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7, 7), (2000, 2000), (1, 0)], "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 101)] + [
        (node, 500) for node in [*range(501, 600), 900]
    ]
    assert collect_sorted_tuples(components_df) == sort_rows(
        expected + [(node, 1000) for node in range(1001, 1200)]
    )
