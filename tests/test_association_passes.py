"""Tests for computing dosage counts and association statistics in a single pass."""

from coatcast.operators.association import (
    compute_dosage_counts,
    logistic_association,
    with_logistic_test,
)
from coatcast.operators.cohort import share_cohort
from tests.support import assert_same_rows, records


def test_single_python_operator_matches_two_step_result(spark):
    # Synthetic genotype calls, too many to fit in one batch slice.
    dosages_expr = "transform(sequence(1, 3000), slot -> tinyint(pmod(hash(id, slot), 4))) AS dosages"
    variants_df = spark.range(800, numPartitions=1).selectExpr(
        "id AS variant_no", dosages_expr
    )
    dogs_df = spark.range(3000).selectExpr(
        "'coat' AS trait", "string(id) AS iid", "id AS slot", "int(id % 2) AS label"
    )
    cohort = share_cohort(dogs_df, ["coat"])
    actual_df = logistic_association(variants_df, cohort)
    plan = actual_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1
    assert (
        len(
            expected := records(
                with_logistic_test(compute_dosage_counts(variants_df, cohort))
            )
        )
        == 800
    )
    assert_same_rows(actual_df, expected)
