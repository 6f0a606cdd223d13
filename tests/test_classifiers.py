"""Tests for held-out classifier accuracy and the model comparison jobs."""

from collections import defaultdict
from statistics import mean

import pytest

from coatcast.limits import TASK_CELLS
from coatcast.plans import tuning
from coatcast.plans.datasets_sql import EXPORTED_DATASETS, HOLDOUT_SPLIT
from coatcast.plans.results_sql import HIT_COUNTS_BY_THRESHOLD
from coatcast.plans.study import genotypes_to_models_job, lists_to_models_job
from coatcast.sources.runs import iter_published_runs, latest_run
from tests import brute_force
from tests.support import assert_same_rows, records, run_sql, read_tsv_rows, write_table


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def trainable_splits(study: str) -> dict[str, list[dict]]:
    splits = group_rows(run_sql(study, HOLDOUT_SPLIT), "trait")
    return {
        trait: rows
        for trait, rows in splits.items()
        if len({r["label"] for r in rows if not r["is_test"]}) == 2
    }


def majority_accuracy(splits: dict[str, list[dict]]) -> float:
    return mean(
        mean(map(int.__eq__, *brute_force.predict_majority_class(rows)))
        for rows in splits.values()
    )


def majority_f1(study: str, colours: list[str]) -> float:
    cohort = brute_force.labelled_dogs(study)
    return mean(
        brute_force.weighted_f1(*brute_force.predict_majority_class(cohort[colour]))
        for colour in colours
    )


@pytest.fixture
def examples(spark):
    """Return synthetic examples whose label depends on the interaction of two features."""
    return spark.range(900).selectExpr(
        "'made_up' AS trait",
        "id AS example_id",
        "id % 5 = 0 AS is_test",
        "transform(sequence(1, 4), no -> tinyint(pmod(hash(id, no), 3))) AS features",
        "int((features[0] > 0) = (features[1] > 1)) AS label",
    )


def test_sweep_covers_every_case_with_features_and_flags_best_models(
    spark, data_folder, tmp_path
):
    study = str(data_folder / "sf0.001")
    rows = records(tuning.threshold_sweep_job(spark, study, str(tmp_path)))
    snp_counts = {
        (r["threshold"], r["trait"]): r["n_variants"]
        for r in run_sql(study, HIT_COUNTS_BY_THRESHOLD)
    }
    assert len(rows) == 7 * sum(map(bool, snp_counts.values()))
    assert all(
        row["snp_count"] == snp_counts[row["threshold"], row["trait"]] for row in rows
    )

    for (threshold, _), group in group_rows(rows, "threshold", "model").items():
        assert group[0]["mean_f1"] == pytest.approx(mean(row["f1"] for row in group))
        assert (
            threshold > 0.001
            or group[0]["mean_f1"]
            > majority_f1(study, [row["trait"] for row in group]) + 0.15
        )
    best = [
        min(group, key=lambda row: (-row["mean_f1"], row["model"]))
        for group in group_rows(rows, "threshold").values()
    ]
    best_overall = max(best, key=lambda row: (row["mean_f1"], row["threshold"]))
    for row in rows:
        assert row["best_for_threshold"] == (
            (row["threshold"], row["model"]) in group_rows(best, "threshold", "model")
        )
        assert row["best_overall"] == (
            row["best_for_threshold"] and row["threshold"] == best_overall["threshold"]
        )
    assert (
        latest_run(spark, str(tmp_path)).reports["winner"].items()
        <= best_overall.items()
    )
    best = [
        {name: row[name] for name in ("threshold", "model", "mean_f1")} for row in best
    ]
    written = read_tsv_rows(
        latest_run(spark, str(tmp_path)) / "best_per_threshold.tsv",
        threshold=float,
        mean_f1=float,
    )
    assert written == sorted(best, key=lambda row: -row["threshold"])


def test_sweep_reports_why_cases_are_skipped(spark, awkward, tmp_path):
    scores_df = tuning.threshold_sweep_job(
        spark, awkward, str(tmp_path), thresholds=[0.1]
    )
    skipped = {
        case["trait"]: case["reason"]
        for case in latest_run(spark, str(tmp_path)).reports["skipped"]
    }
    assert skipped == {
        "yellow": "no_features",
        "grey_or_blue": "no_features",
        "tan": "one_label",
        "cream": "one_label",
    }
    assert scores_df.count() == 4 * 7


def test_end_to_end_pipeline_trains_at_best_threshold_and_resumes(
    spark, data_folder, tmp_path
):
    study = str(data_folder / "sf0.001")
    rows = records(genotypes_to_models_job(spark, study, str(tmp_path)))
    (threshold,) = {row["threshold"] for row in rows}
    assert (
        threshold
        == latest_run(spark, str(tmp_path / "sweep")).reports["winner"]["threshold"]
    )
    gwas_stats = brute_force.colour_tests(study)
    retained_snps = brute_force.kept_snps(study)
    for row in rows:
        trait_stats = (
            gwas_stats[row["trait"], variant["variant_no"]] for variant in retained_snps
        )
        assert row["snp_count"] == sum(
            brute_force.is_significant(stats, threshold) for stats in trait_stats
        )
    best_f1 = max(
        mean(row["f1"] for row in group) for group in group_rows(rows, "model").values()
    )
    assert best_f1 > majority_f1(study, list(group_rows(rows, "trait"))) + 0.1

    assert_same_rows(genotypes_to_models_job(spark, study, str(tmp_path)), rows)
    assert [
        len(list(iter_published_runs(spark, str(stage))))
        for stage in tmp_path.iterdir()
    ] == [1] * 6


def test_models_trained_on_existing_snp_lists_beat_majority_baseline(
    spark, data_folder
):
    study = str(data_folder / "sf0.001")
    snp_counts = {
        row["trait"]: row["snp_count"] for row in run_sql(study, EXPORTED_DATASETS)
    }
    rows = records(lists_to_models_job(spark, study))
    assert len(rows) == 6 * len(snp_counts) and all(
        row["snp_count"] == snp_counts[row["trait"]] for row in rows
    )
    assert (
        min(row["mean_f1"] for row in rows) > majority_f1(study, list(snp_counts)) + 0.1
    )
