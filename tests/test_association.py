"""Tests for association results against reference models fitted on one row per dog."""

import math
from collections import defaultdict

import pytest

from coatcast.plans import association, lab
from coatcast.plans.results_sql import SIGNIFICANT_SNPS
from coatcast.plans.study import genotypes_to_hits_job
from coatcast.settings import COLOURS
from coatcast.streaming.lab_sql import DOGS_BY_LABEL_AND_DOSAGE
from tests import brute_force
from tests.brute_force import is_significant
from tests.support import assert_same_rows, read_rows, run_sql

TOLERANCE = 1e-7


def test_gwas_covers_every_colour_and_variant(spark, study):
    expected = [
        {
            "trait": colour,
            "variant_no": variant_no,
            **stats,
            "significant": is_significant(stats),
        }
        for (colour, variant_no), stats in brute_force.colour_tests(study).items()
    ]
    assert {row["fit"] for row in expected} == {"none", "plain", "firth"}
    assert_same_rows(association.colour_gwas_job(spark, study), expected, TOLERANCE)


def test_training_only_gwas_uses_only_training_split(spark, study):
    common_variants = {
        variant["variant_no"] for variant in brute_force.snps(study, 0.0016)
    }
    expected = [
        {"trait": colour, "variant_no": variant_no}
        | {name: stats[name] for name in ("obs_ct", "odds_ratio", "p")}
        for (colour, variant_no), stats in brute_force.colour_tests(
            study, training_only=True
        ).items()
        if variant_no in common_variants and is_significant(stats)
    ]
    assert_same_rows(association.training_only_gwas(spark, study), expected, TOLERANCE)


def test_end_to_end_pipeline_tests_only_retained_variants(spark, study):
    snp_ids = {
        variant["variant_no"]: variant["snp_id"]
        for variant in brute_force.kept_snps(study)
    }
    expected = [
        dict(
            trait=colour,
            variant_no=variant_no,
            snp_id=snp_ids[variant_no],
            odds_ratio=stats["odds_ratio"],
            p=stats["p"],
        )
        for (colour, variant_no), stats in brute_force.colour_tests(study).items()
        if variant_no in snp_ids and is_significant(stats)
    ]
    assert_same_rows(genotypes_to_hits_job(spark, study), expected, TOLERANCE)


def test_replication_retests_study_hits_on_local_cohort(spark, study):
    study_p = {
        (row["trait"], row["snp_id"]): row["p"]
        for row in run_sql(study, SIGNIFICANT_SNPS)
    }
    snp_ids = {
        variant["variant_no"]: variant["snp_id"]
        for variant in brute_force.variants(study)
    }
    expected = [
        {
            "trait": colour,
            "variant_no": variant_no,
            "study_p": study_p[colour, snp_ids[variant_no]],
        }
        | {
            "own_odds_ratio": stats["odds_ratio"],
            "own_p": stats["p"],
            "replicated": is_significant(stats),
        }
        for (colour, variant_no), stats in brute_force.colour_tests(study).items()
        if (colour, snp_ids[variant_no]) in study_p
    ]
    assert_same_rows(association.hit_replication(spark, study), expected, TOLERANCE)


def test_height_is_regressed_on_every_variant(spark, study):
    dogs = [
        d
        for d in read_rows(study, "dogs")
        if d["height_cm"] not in (None, -9) and math.isfinite(d["height_cm"])
    ]
    expected = [
        {"variant_no": v["variant_no"]}
        | brute_force.linear_test(brute_force.observations(v, dogs, "height_cm"))
        for v in brute_force.variants(study)
    ]
    assert_same_rows(association.linear_gwas(spark, study), expected, TOLERANCE)


def test_lab_markers_are_tested_on_current_calls_and_labels(spark, study):
    observations = defaultdict(list)
    for cell in run_sql(study, DOGS_BY_LABEL_AND_DOSAGE):
        observations[cell["trait"], cell["marker_id"]] += [
            (cell["dosage"], cell["label"])
        ] * cell["n_dogs"]
    expected = [
        {"trait": colour, "marker_id": marker["marker_id"]}
        | brute_force.logistic_test(observations[colour, marker["marker_id"]])
        for colour in COLOURS
        for marker in read_rows(study, "panel_markers")
    ]
    assert_same_rows(lab.lab_cohort_gwas(spark, study), expected, TOLERANCE)


def test_colour_without_phenotype_column_raises(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="no column for .*merle"):
        association.colour_gwas_job(
            spark, awkward, str(tmp_path), colours=["black", "merle"]
        )
    assert not list(tmp_path.iterdir())
