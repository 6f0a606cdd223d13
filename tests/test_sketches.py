"""Tests that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from coatcast.plans import quality, results
from coatcast.plans.terms_sql import IS_COLOUR, RESULTS
from tests import brute_force
from tests.support import records, run_sql

VALID_RESULTS = f"WITH {RESULTS} SELECT trait, snp_id, p FROM results WHERE {IS_COLOUR} AND p IS NOT NULL"


def assert_near_rank(
    values: list[float], value: float, quantile: float, rel_error: float
) -> None:
    min_rank = bisect_left(sorted(values), value) + 1
    max_rank = bisect_right(sorted(values), value)
    assert min_rank <= max_rank
    assert (
        min_rank - rel_error * len(values) - 1
        <= quantile * len(values)
        <= max_rank + rel_error * len(values) + 1
    )


def test_frequency_quantiles(spark, study):
    mafs_by_chrom = defaultdict(list)
    for variant in brute_force.snps(study, 0):
        mafs_by_chrom[variant["chrom"]].append(variant["maf"])
    rows = records(quality.approx_maf_quantiles(spark, study))
    assert len(rows) == 5 * len(mafs_by_chrom)
    for row in rows:
        assert row["n"] == len(mafs_by_chrom[row["chrom"]])
        assert_near_rank(
            mafs_by_chrom[row["chrom"]], row["maf"], row["pct"] / 100, 0.01
        )


def test_p_value_quantiles(spark, study):
    p_values_by_trait = defaultdict(list)
    for row in run_sql(study, VALID_RESULTS):
        p_values_by_trait[row["trait"]].append(row["p"])
    rows = records(results.approx_p_quantiles(spark, study))
    assert len(rows) == 6 * len(p_values_by_trait)
    for row in rows:
        assert row["n"] == len(p_values_by_trait[row["trait"]])
        assert_near_rank(
            p_values_by_trait[row["trait"]],
            row["observed_p"],
            row["expected_p"],
            0.0005,
        )


def test_distinct_hit_estimates(spark, study):
    rows_with_id = [
        row for row in run_sql(study, VALID_RESULTS) if row["snp_id"] is not None
    ]
    rows = records(results.approx_distinct_hits(spark, study))
    assert len({(row["threshold"], row["trait"]) for row in rows}) == len(rows) == 72
    for row in rows:
        ids = [
            hit["snp_id"]
            for hit in rows_with_id
            if hit["p"] < row["threshold"] and row["trait"] in ("all", hit["trait"])
        ]
        assert row["n_rows"] == len(ids)
        assert abs(row["approx_ids"] - len(set(ids))) <= (
            max(2, 0.05 * len(set(ids))) if ids else 0
        )
