"""Tests for decision tree importance, nearest-neighbour mutual information and consensus feature selection."""

import csv
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from coatcast.plans import selection, selection_sql
from coatcast.settings import COLOURS
from coatcast.sources.runs import get_latest_files, latest_run
from tests import brute_force
from tests.support import assert_same_rows, read_rows, records, run_sql, read_text_lines


def expected_consensus_selection(rows: list[dict]) -> list[dict]:
    """Return the rows ranked in the top half by all four scores, in descending chi-square order."""
    rankings = [
        sorted(
            rows,
            key=lambda row: (
                row[metric] is None,
                -round(row[metric] or 0, 10),
                row["variant_no"],
            ),
        )
        for metric in ("chi2", "mi", "ig", "kl")
    ]
    return [
        row
        for row in rankings[0]
        if all(row in ranking[: max(1, len(rows) // 2)] for ranking in rankings)
    ]


def test_importances_match_recursive_tree_reference(spark, study):
    calls, expected = defaultdict(dict), []
    for row in sorted(
        run_sql(study, selection_sql.IMPUTED_DOSAGES), key=lambda row: row["variant_no"]
    ):
        calls[row["trait"]][row["variant_no"]] = np.array(row["dosages"])
    for colour, features in calls.items():
        dogs = sorted(
            brute_force.labelled_dogs(study)[colour], key=lambda dog: dog["slot"]
        )
        labels = np.array([dog["label"] for dog in dogs])
        if 0 < labels.sum() < len(labels):
            gains = brute_force.tree_gains(features, labels)
            expected += [
                {
                    "trait": colour,
                    "variant_no": i,
                    "ig": gains[i] / (gains.total() or 1),
                }
                for i in features
            ]
    assert_same_rows(selection.tree_importance_scores(spark, study), expected, 1e-6)


def test_consensus_selects_variants_in_top_half_of_all_four_scores(
    spark, study, tmp_path
):
    rows = records(selection.consensus_selection_job(spark, study, str(tmp_path)))
    keys = {(row["trait"], row["variant_no"]) for row in rows}
    reference_queries = {
        "chi2": selection_sql.CHI_SQUARE_SCORES,
        "mi": selection_sql.MUTUAL_INFORMATION_SCORES,
        "kl": selection_sql.KL_DIVERGENCE_SCORES,
    }
    listed_keys = {
        (row["trait"], row["variant_no"])
        for row in run_sql(study, selection_sql.IMPUTED_DOSAGES)
    }
    for metric, sql in reference_queries.items():
        scores = {
            (row["trait"], row["variant_no"]): row[metric]
            for row in run_sql(study, sql)
        }
        assert keys == listed_keys & scores.keys()
        assert all(
            row[metric] == pytest.approx(scores[row["trait"], row["variant_no"]])
            for row in rows
        )

    files = get_latest_files(spark, str(tmp_path), "consensus")
    reports = latest_run(spark, str(tmp_path)).reports
    assert len(files) == len(reports["snps"]) + len(reports["skipped"]) == 8
    for colour, counts in reports["snps"].items():
        trait_rows = [row for row in rows if row["trait"] == colour]
        selected = expected_consensus_selection(trait_rows)
        assert all(row["is_consensus"] == (row in selected) for row in trait_rows)
        assert counts == {"listed": len(trait_rows), "consensus": len(selected)}
        parts = read_text_lines(files[f"Consensus_Q243_{colour}_coat_color.csv"])
        assert [line["SNP_ID"] for part in parts for line in csv.DictReader(part)] == [
            row["snp_id"] for row in selected
        ]


def test_explicit_snp_list_path_accepts_any_filename(spark, awkward, tmp_path):
    ids = sorted(
        {
            variant["snp_id"]
            for variant in brute_force.sound_snps(awkward)
            if " " not in variant["snp_id"]
        }
    )
    filenames = [
        "SNP_Q243_black_coat_color.txt",
        "my_hits.tsv",
        "run7_SNP_Q243_white_coat_color.txt",
    ]
    for filename in filenames:
        (tmp_path / filename).write_text("\n".join(["variant_id", *ids[:30]]))
    (tmp_path / "bad.txt").write_text("\n".join(["name", *ids[:30]]))

    def run_consensus(filename: str) -> list[dict]:
        path = str(tmp_path / filename)
        return records(
            selection.consensus_selection_job(
                spark, awkward, snp_lists=path, colours=["black"]
            )
        )

    baseline, *other_results = map(run_consensus, filenames)
    assert {row["snp_id"] for row in baseline} == set(ids[:30])
    for rows in other_results:
        assert_same_rows(rows, baseline)
    with pytest.raises(ValueError, match="neither a variant_id nor a SNP_ID column"):
        run_consensus("bad.txt")

    valid_path = str(tmp_path / filenames[1])
    invalid_path = str(tmp_path / "bad.txt")
    pairs = [(valid_path, "black"), (valid_path, "tan"), (invalid_path, "black")]
    rows = selection.named_lists_consensus_job(
        spark, awkward, str(tmp_path / "out"), lists=pairs
    )
    assert_same_rows(rows, [{"file_path": valid_path} | row for row in baseline])
    reports = latest_run(spark, str(tmp_path / "out")).reports
    assert (reports["errors"], reports["skipped"]) == (
        {f"black:{invalid_path}": "no_id_column"},
        {f"tan:{valid_path}": "one_label"},
    )


def test_named_lists_are_scored_independently(spark, data_folder, tmp_path):
    study = str(data_folder / "sf0.01")
    rows = records(selection.named_lists_consensus_job(spark, study, str(tmp_path)))
    expected = {}
    files = {}
    for line in sorted(
        read_rows(study, "snp_list_lines"), key=lambda line: line["line_no"]
    ):
        files.setdefault(line["file_path"], []).append(line["line"].split())
    for (path, (header, *lines)), colour in product(files.items(), COLOURS):
        id_column = next(
            (column for column in ("variant_id", "SNP_ID") if column in header), None
        )
        ids = {
            line[header.index(id_column)]
            for line in lines
            if id_column and len(line) == len(header)
        }
        variant_nos = sorted(
            v["variant_no"] for v in brute_force.variants(study) if v["snp_id"] in ids
        )
        if variant_nos and f"Q243_{colour}_coat_color" in path.rpartition("/")[2]:
            expected[path, colour] = variant_nos
    assert len(rows) == sum(map(len, expected.values())) > 0
    run = latest_run(spark, str(tmp_path))
    for (path, colour), variant_nos in expected.items():
        group = [
            row for row in rows if (row["file_path"], row["trait"]) == (path, colour)
        ]
        assert sorted(row["variant_no"] for row in group) == variant_nos and sum(
            row["ig"] for row in group
        ) == pytest.approx(1)
        selected = expected_consensus_selection(group)
        assert all(row["is_consensus"] == (row in selected) for row in group)
        parts = read_text_lines(
            run / f"consensus/{run.reports['files'][f'{colour}:{path}']}"
        )
        assert [line["SNP_ID"] for part in parts for line in csv.DictReader(part)] == [
            row["snp_id"] for row in selected
        ]


def test_neighbour_mi_approximates_exact_mi_and_is_deterministic(spark, data_folder):
    study = str(data_folder / "sf0.001")
    scores = run_sql(study, selection_sql.MUTUAL_INFORMATION_SCORES)
    exact_mi = {(row["trait"], row["variant_no"]): row["mi"] for row in scores}
    rows = records(selection.neighbour_mi_scores(spark, study))
    errors = np.array(
        [
            row["neighbour_mi"] - exact_mi[row["trait"], row["variant_no"]]
            for row in rows
        ]
    )
    assert len(rows) == len(run_sql(study, selection_sql.IMPUTED_DOSAGES))
    assert (
        min(row["neighbour_mi"] for row in rows) >= 0
        and max(row["neighbour_mi"] for row in rows) > 0.08
    )
    assert np.abs(errors).max() < 0.05 and abs(errors.mean()) < 0.01
    assert_same_rows(selection.neighbour_mi_scores(spark, study), rows)
