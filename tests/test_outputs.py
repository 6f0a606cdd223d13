"""Tests for the side tables and reports that jobs write in addition to their returned rows."""

import re
from collections import Counter

import pytest

from coatcast.plans import (
    association,
    datasets,
    filesets,
    lab,
    quality,
    results,
    snp_lists,
)
from coatcast.plans.datasets_sql import DATASET_ROWS, FEATURE_STATISTICS, HOLDOUT_SPLIT
from coatcast.plans.filesets_sql import FILESET_STATUS
from coatcast.plans.results_sql import RESULT_FILE_INVENTORY
from coatcast.plans.snp_lists_sql import LISTED_ID_MATCHES
from coatcast.settings import COLOURS
from coatcast.sources.merged_table import read_side_table
from coatcast.sources.runs import latest_run
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    run_sql,
    snp_id,
    read_tsv_rows,
)


@pytest.fixture
def run_of(spark, awkward, tmp_path):
    """Provide a function that runs a job on the edge-case study and returns the published run."""

    def run_job(job, **settings):
        job(spark, awkward, str(tmp_path), **settings)
        return latest_run(spark, str(tmp_path))

    return run_job


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    assert rows
    return [{column: row[column] for column in columns} for row in rows]


def test_frequencies_are_reported_before_and_after_filtering(run_of, awkward):
    run = run_of(quality.hard_filter_job)
    for stage, min_maf in (("before", None), ("after", 0.0016)):
        actual = read_tsv_rows(
            run / f"frequencies_{stage}.tsv", variant_no=int, maf=float
        )
        expected = select_columns(
            brute_force.snps(awkward, min_maf), "variant_no", "maf"
        )
        assert_same_rows(select_columns(actual, "variant_no", "maf"), expected)


def test_pruning_writes_kept_and_pruned_variants_and_duplicate_ids(run_of, awkward):
    run = run_of(quality.situational_filter_job)
    qc_snps = brute_force.sound_snps(awkward)
    kept = {v["variant_no"] for v in brute_force.kept_snps(awkward)}
    for filename, is_kept in (("kept.tsv", True), ("pruned.tsv", False)):
        expected = [v for v in qc_snps if (v["variant_no"] in kept) == is_kept]
        assert_same_rows(
            read_tsv_rows(run / filename, variant_no=int),
            select_columns(expected, "variant_no", "snp_id"),
        )
    duplicates = {
        variant_id: count
        for variant_id, count in Counter(v["snp_id"] for v in qc_snps).items()
        if count > 1
    }
    assert (
        {
            row["snp_id"]: int(row["n_sharing"])
            for row in read_tsv_rows(run / "repeated_ids.tsv")
        }
        == duplicates
        != {}
    )


def test_held_out_dogs_are_written(run_of, awkward):
    cohort = brute_force.labelled_dogs(awkward)
    expected = [
        {"trait": trait, "iid": dog["iid"]}
        for trait in cohort
        for dog in cohort[trait]
        if dog["is_test"]
    ]
    assert_same_rows(
        read_tsv_rows(run_of(association.training_only_gwas) / "held_out_dogs.tsv"),
        expected,
    )


def test_snp_counts_are_written_in_descending_order(run_of):
    run = run_of(datasets.dataset_export_job)
    actual = [
        tuple(row.values())
        for row in read_tsv_rows(run / "snp_counts.tsv", snp_count=int)
    ]
    assert (
        actual
        == sorted(
            run.reports["snp_counts"].items(), key=lambda item: (-item[1], item[0])
        )
        != []
    )


def test_unmatched_snp_ids_are_written(run_of, awkward):
    unmatched = [
        row for row in run_sql(awkward, LISTED_ID_MATCHES) if not row["n_variants"]
    ]
    assert_same_rows(
        read_tsv_rows(run_of(snp_lists.extract_listed_variants) / "ids_not_found.tsv"),
        select_columns(unmatched, "snp_id"),
    )


def test_transpose_writes_array_position_of_each_variant(run_of, awkward):
    expected, bin_counts = [], Counter()
    for variant in sorted(
        brute_force.snps(awkward, 0.0016), key=lambda v: (v["pos"], v["variant_no"])
    ):
        bin_counts[bin_key := (variant["chrom"], variant["pos"] // 10_000_000)] += 1
        expected.append(
            {"variant_no": variant["variant_no"], "place": bin_counts[bin_key]}
        )
    assert_same_rows(
        run_of(datasets.genotype_transpose)
        .read_table("list_places")
        .select(*expected[0]),
        expected,
    )


def test_feature_names_and_scaled_rows_use_the_same_feature_order(run_of, awkward):
    statistics = sorted(
        run_sql(awkward, FEATURE_STATISTICS), key=lambda row: row["feature"]
    )
    by_trait = {
        row["trait"]: [stat for stat in statistics if stat["trait"] == row["trait"]]
        for row in statistics
    }
    names = records(
        run_of(datasets.dataset_csv_import)
        .read_table("feature_names")
        .orderBy("position")
    )
    for trait, trait_stats in by_trait.items():
        assert [row["feature"] for row in names if row["trait"] == trait] == [
            row["feature"] for row in trait_stats
        ]

    calls = {row["line_id"]: row["features"] for row in run_sql(awkward, DATASET_ROWS)}
    scaled = {
        row["example_id"]: row
        for row in records(run_of(datasets.feature_scaling).read_table("scaled"))
    }
    examples = [
        row for row in run_sql(awkward, HOLDOUT_SPLIT) if row["trait"] in by_trait
    ]
    assert len(scaled) == len(examples) > 0
    for row in examples:
        pairs, actual = (
            zip(calls[row["line_id"]], by_trait[row["trait"]]),
            scaled[row["line_id"]],
        )
        expected = [
            ((stat["fill_value"] if x is None else x) - stat["train_mean"])
            / stat["divisor"]
            for x, stat in pairs
        ]
        assert (actual["is_test"], actual["features"]) == (
            row["is_test"],
            pytest.approx(expected),
        )


def test_dogs_in_valid_filesets_are_written_with_their_slots(run_of, awkward):
    valid_ids = {
        row["fileset_id"]
        for row in run_sql(awkward, FILESET_STATUS)
        if row["status"] == "ok"
    }
    expected = [
        {"fileset_id": row["fileset_id"], "slot": slot, "iid": iid}
        for row in read_rows(awkward, "filesets")
        if row["fileset_id"] in valid_ids
        for slot, iid in enumerate(
            re.findall(r"(?m)^[ \t\r]*[^ \t\r\n]+[ \t\r]+([^ \t\r]+)", row["fam"])
        )
    ]
    assert_same_rows(
        run_of(filesets.fileset_import).read_table("fileset_dogs").select(*expected[0]),
        expected,
    )


def test_lab_dataset_writes_markers_in_marker_id_order(run_of, awkward):
    markers = sorted(
        read_rows(awkward, "panel_markers"), key=lambda marker: marker["marker_id"]
    )
    actual = records(
        run_of(lab.lab_dataset_build)
        .read_table("markers")
        .orderBy("place")
        .drop("place")
    )
    assert actual == [
        {"marker_id": marker["marker_id"], "snp_id": snp_id(marker)}
        for marker in markers
    ]


def test_unrecognised_files_and_colours_without_results_are_reported(
    spark, run_of, awkward, tmp_path
):
    files = run_sql(awkward, RESULT_FILE_INVENTORY)
    run_of(results.assoc_results_upsert)
    other_files_df = read_side_table(
        spark, str(tmp_path), "other_files", "file_path string"
    ).distinct()
    assert_same_rows(
        other_files_df,
        select_columns([file for file in files if file["trait"] is None], "file_path"),
    )
    colours = [*COLOURS, "merle"]
    missing_colours = [
        colour for colour in colours if colour not in {file["trait"] for file in files}
    ]
    assert (
        run_of(results.significant_snp_lists, colours=colours).reports[
            "colours_without_results"
        ]
        == missing_colours
    )
