"""Tests that operators return the same rows with and without hot-key splitting."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coatcast import limits
from coatcast.operators.checkpoints import collect_bounded
from coatcast.operators.linkage import LinkageRule, map_linked_pairs
from coatcast.operators.partitioning import skew_aware_join
from coatcast.operators.ranking import with_rank, with_top_n_flag
from coatcast.plans import association, quality
from tests.support import assert_same_rows, records


@pytest.fixture
def skewed(spark) -> DataFrame:
    return spark.range(600, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS key", "id % 7 AS score"
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("group_rows", [1000, 300, 25])
def test_ranks_are_exact_regardless_of_group_splitting(skewed, set_limits, group_rows):
    set_limits({limits.GROUP_ROWS: group_rows})
    rows = sorted(records(skewed), key=lambda row: (-row["score"], row["id"]))
    expected = []
    for key in range(50):
        group = [row for row in rows if row["key"] == key]
        expected += [
            row | {"place": rank, "group_size": len(group)}
            for rank, row in enumerate(group, 1)
        ]
    assert_same_rows(
        with_rank(skewed, ["key"], ["-score", "id"]).select(*expected[0]), expected
    )


@pytest.mark.parametrize("count", [1, 70, 101, 200, 500])
def test_top_n_is_exact_with_ties_and_extreme_scores(spark, set_limits, count):
    set_limits({limits.GROUP_ROWS: 25})
    score_expr = "array(0D, -0D, double('inf'), -1e300D, 1e-300D, -1 - id * 1e-12D, 1 / (id + 1))[id % 7] AS score"
    df = spark.range(400).selectExpr("id % 2 AS half", "id", score_expr)
    expected_df = with_rank(df, ["half"], ["score", "id"]).selectExpr(
        *df.columns, f"place <= {count} AS in_top"
    )
    assert_same_rows(
        with_top_n_flag(df, ["half"], ["score", "id"], lit(count)), records(expected_df)
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "strategy"),
    [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_when_small(
    spark, skewed, set_limits, capsys, broadcast_bytes, strategy
):
    set_limits({limits.BROADCAST_BYTES: broadcast_bytes, limits.GROUP_ROWS: 25})
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "string(id) AS name")
    joined_df = skew_aware_join(skewed, lookup_df, ["key"], "id", "left")
    plan = get_query_plan(joined_df, capsys)
    assert strategy in plan and ("Broadcast" in plan) == bool(broadcast_bytes)
    assert_same_rows(joined_df, records(skewed.join(lookup_df, "key", "left")))


def test_variants_at_one_position_are_split_into_bounded_tiles(spark, set_limits):
    set_limits({limits.TILE_VARIANTS: 50})
    site_exprs = "'1' AS chrom", "2500000L AS pos", "array(0Y, 1Y) AS dosages"
    df = spark.range(400).selectExpr("id AS variant_no", *site_exprs)

    def measure_tile(tile, pairs):
        return type(tile).from_pydict(
            {"variants": [tile.num_rows], "pairs": [len(pairs.a)]}
        )

    tiles_df = map_linked_pairs(
        df, LinkageRule(), measure_tile, "variants bigint, pairs bigint"
    )
    max_tile_size, pair_count = tiles_df.agg(F.max("variants"), F.sum("pairs")).first()
    assert max_tile_size < 150
    assert pair_count == 400 * 399 // 2

    focused_df = map_linked_pairs(
        df,
        LinkageRule(),
        measure_tile,
        "variants bigint, pairs bigint",
        focus="variant_no < 2",
    )
    assert focused_df.agg(F.sum("pairs")).first()[0] == 399 + 398


@pytest.mark.parametrize(
    "job", [quality.hwe_exact_test, association.trait_dosage_counts]
)
def test_per_variant_statistics_need_one_scan_and_no_shuffle(
    spark, awkward, capsys, job
):
    plan = get_query_plan(job(spark, awkward), capsys)
    assert "Exchange" not in plan and plan.count("FileScan") == plan.count("Arrow") == 1


def test_variant_kind_counts_does_not_read_dosages(spark, awkward, capsys):
    assert "dosages" not in get_query_plan(
        quality.variant_kind_counts(spark, awkward), capsys
    )


def test_collect_bounded_raises_above_row_limit(skewed, set_limits):
    set_limits({limits.COLLECTED_ROWS: 599})
    with pytest.raises(ValueError, match="More than 599 rows of scores"):
        collect_bounded(skewed, "scores")
