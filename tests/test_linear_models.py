"""Check linear classifiers and saved-model predictions against reference fits."""

import math
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest

from coatcast.plans import selection_sql, tuning
from coatcast.plans.datasets_sql import IMPUTED_CELLS
from coatcast.plans.terms_sql import CURRENT_CALLS
from coatcast.streaming.lab import stream_colour_predictions
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    run_sql,
    snp_id,
    write_table,
)


@cache
def training_sets(study: str) -> dict[str, SimpleNamespace]:
    """Return the feature names, scaled training rows and exact logistic weights for each trainable trait."""
    rows_by_trait, datasets = defaultdict(list), {}
    for row in run_sql(study, f"WITH {IMPUTED_CELLS} FROM split WHERE NOT is_test"):
        rows_by_trait[row["trait"]].append(row)
    for trait, rows in rows_by_trait.items():
        labels = [row["label"] for row in rows]
        features = [row["features"] for row in rows]
        if rows[0]["names"] and len(set(labels)) == 2:
            scale = brute_force.fit_scaler(features)
            weights = brute_force.fit_logistic_weights(scale(features), labels)
            names = rows[0]["names"]
            datasets[trait] = SimpleNamespace(
                names=names, scale=scale, x=scale(features), y=labels, weights=weights
            )
    return datasets


def expected_odds_ratios(study: str) -> list[dict]:
    return [
        {
            "trait": trait,
            "feature": name,
            "odds_ratio": math.exp(weight),
            "n_train": len(data.y),
        }
        for trait, data in training_sets(study).items()
        for name, weight in zip([*data.names, "(intercept)"], data.weights)
    ]


def expected_predictions(
    study: str, key_cols: list[str]
) -> list[tuple[dict, str, dict]]:
    snp_ids = {
        marker["marker_id"]: snp_id(marker)
        for marker in read_rows(study, "panel_markers")
    }
    calls_by_sample = defaultdict(dict)
    for call in run_sql(
        study,
        f"WITH {CURRENT_CALLS} FROM judged_calls WHERE is_valid ORDER BY called_at, call_id",
    ):
        calls_by_sample[tuple(call[name] for name in key_cols)][
            snp_ids[call["marker_id"]]
        ] = call["dosage"]
    expected = []
    for trait, data in training_sets(study).items():
        for key, calls in calls_by_sample.items():
            row = [calls.get(name) for name in data.names]
            probability = 1 / (
                1 + math.exp(-np.append(data.scale([row]), 1) @ data.weights)
            )
            expected.append(
                (
                    dict(zip(key_cols, key)),
                    trait,
                    {"n_filled": row.count(None), "probability": probability},
                )
            )
    return expected


def assert_near_minimum_cost(rows: list[dict], study: str) -> None:
    assert {row["trait"] for row in rows} == training_sets(study).keys()
    for trait, data in training_sets(study).items():
        by_feature = {row["feature"]: row for row in rows if row["trait"] == trait}
        weights = np.array([by_feature[name]["weight"] for name in data.names])
        margins = (2 * np.array(data.y) - 1) * (
            data.x @ weights + by_feature["(intercept)"]["weight"]
        )
        cost = weights @ weights / 2 + np.maximum(1 - margins, 0).sum()
        assert all(
            (row["cost"], row["n_train"]) == (pytest.approx(cost), len(data.y))
            for row in by_feature.values()
        )
        assert cost <= 1.05 * brute_force.hinge_cost_lower_bound(data.x, data.y)


def expected_comparison(
    study: str, selections: dict[str, set[tuple[str, int]]]
) -> list[dict]:
    expected = []
    for colour, dogs in brute_force.labelled_dogs(study).items():
        splits = [
            [dog for dog in dogs if dog["is_test"] == is_test]
            for is_test in (False, True)
        ]
        train_y, test_y = ([dog["label"] for dog in split] for split in splits)
        for name, selected in selections.items():
            snps = [
                variant
                for variant in brute_force.variants(study)
                if (colour, variant["variant_no"]) in selected
            ]
            if not snps or len(set(train_y)) < 2:
                continue
            train_x, test_x = (
                [
                    [brute_force.get_dosage(v, dog["slot"]) for v in snps]
                    for dog in split
                ]
                for split in splits
            )
            scale = brute_force.fit_scaler(train_x)
            weights = brute_force.fit_logistic_weights(scale(train_x), train_y)
            scores = scale(test_x) @ weights[:-1] + weights[-1]
            log_loss = float(np.logaddexp(0, np.where(test_y, -scores, scores)).mean())
            f1 = brute_force.weighted_f1(test_y, (scores > 0).astype(int).tolist())
            sizes = {"snp_count": len(snps), "n_test": len(test_y)}
            expected.append(
                {
                    "trait": colour,
                    "selection": name,
                    **sizes,
                    "log_loss": log_loss,
                    "f1": f1,
                }
            )
    return expected


def test_late_calls_update_streaming_predictions(spark, study):
    predictions = expected_predictions(study, ["dog_id", "chip_id"])
    expected = [
        {**sample, "trait": trait, **result} for sample, trait, result in predictions
    ]
    assert_same_rows(
        stream_colour_predictions(spark, study, files_per_batch=1), expected, 1e-8
    )


def test_consensus_model_gain_matches_reference(spark, study):
    queries = {
        "listed": selection_sql.IMPUTED_DOSAGES,
        "consensus": selection_sql.THREE_SCORE_CONSENSUS,
    }
    selections = {
        name: {(row["trait"], row["variant_no"]) for row in run_sql(study, sql)}
        for name, sql in queries.items()
    }
    assert_same_rows(
        tuning.consensus_model_gain(spark, study),
        expected_comparison(study, selections),
        1e-7,
    )


def test_selection_leakage_gap_matches_reference(spark, study):
    common_snps = {variant["variant_no"] for variant in brute_force.snps(study, 0.0016)}
    results_by_cohort = {
        "all_dogs": brute_force.colour_tests(study),
        "training_dogs": brute_force.colour_tests(study, training_only=True),
    }
    selections = {
        name: {
            key
            for key, result in results.items()
            if key[1] in common_snps and brute_force.is_significant(result)
        }
        for name, results in results_by_cohort.items()
    }
    assert_same_rows(
        tuning.selection_leakage_gap(spark, study),
        expected_comparison(study, selections),
        1e-7,
    )
