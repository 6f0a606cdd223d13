"""Tests that interrupted jobs and streams publish no partial output and produce the same result on restart."""

import shutil
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coatcast.plans import (
    association,
    datasets,
    filesets,
    filesets_sql,
    lab,
    lab_sql,
    results,
    results_sql,
)
from coatcast.plans.study import genotypes_to_hits_job
from coatcast.plans.terms_sql import CURRENT_CALLS
from coatcast.sources.files import Files
from coatcast.sources.merged_table import MergedTable, read_side_table
from coatcast.sources.runs import Run, get_latest_files, iter_published_runs
from coatcast.streaming import lab as lab_streams
from coatcast.streaming import lab_sql as lab_streams_sql
from coatcast.streaming import study as study_streams
from coatcast.streaming import study_sql as study_streams_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    run_sql,
    read_text_lines,
    write_table,
)


class Stopped(Exception):
    pass


@contextmanager
def stopped_after(
    owner: type, method: str, calls: int, name: str | None = None
) -> Iterator[None]:
    """Inject a failure after `calls` calls to `method` (with first argument `name`, if set) and expect it to raise."""
    original = getattr(owner, method)
    matched_calls = []

    def call_with_fault_injection(self, first_arg, *args, **kwargs):
        result = original(self, first_arg, *args, **kwargs)
        if name in (None, first_arg):
            matched_calls.append(first_arg)
            if len(matched_calls) == calls:
                raise Stopped
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Stopped, StreamingQueryException)
    ):
        patch.setattr(owner, method, call_with_fault_injection)
        yield
    assert len(matched_calls) == calls


def count_finished_runs(spark, folder) -> int:
    return len(list(iter_published_runs(spark, str(folder))))


def test_study_reuses_only_completed_stages_with_unchanged_inputs(
    spark, awkward, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    for name in ("variants", "dogs", "phenotypes"):
        write_table(source, name, read_rows(awkward, name))

    def count_stage_runs() -> list[int]:
        return [
            count_finished_runs(spark, output / stage)
            for stage in ("hard_filter", "analysis_ready", "association")
        ]

    with stopped_after(Run, "write_table", 1, "variants"):
        genotypes_to_hits_job(spark, str(source), str(output))
    assert count_stage_runs() == [1, 0, 0]
    resumed_rows = records(genotypes_to_hits_job(spark, str(source), str(output)))
    assert count_stage_runs() == [1, 1, 1]
    assert_same_rows(genotypes_to_hits_job(spark, awkward), resumed_rows)

    assert genotypes_to_hits_job(
        spark, str(source), str(output), max_r2=0.9
    ).count() > len(resumed_rows)
    assert count_stage_runs() == [1, 2, 2]
    conflicting_labels = [
        {"iid": dog["iid"], "q243_black_coat_color": 1}
        for dog in read_rows(awkward, "dogs")
    ]
    write_table(source, "phenotypes", conflicting_labels)
    assert (
        genotypes_to_hits_job(spark, str(source), str(output), max_r2=0.9)
        .filter("trait = 'black'")
        .isEmpty()
    )
    assert count_stage_runs() == [1, 2, 3]


def test_study_validates_schemas_before_processing(spark, awkward, tmp_path):
    write_table(tmp_path, "variants", read_rows(awkward, "variants"))
    pq.write_table(pa.table({"iid": [117]}), tmp_path / "dogs.parquet")
    with pytest.raises(
        ValueError, match="iid is bigint instead of string; slot is absent"
    ):
        genotypes_to_hits_job(
            spark, str(tmp_path), str(tmp_path / "output"), phenotypes=awkward
        )
    assert not (tmp_path / "output").exists()


def test_rerun_replaces_files_only_for_selected_colours(spark, awkward, tmp_path):
    def read_snp_list(colour: str) -> list[str]:
        path = get_latest_files(spark, str(tmp_path), "snp_lists")[
            f"SNP_Q243_{colour}_coat_color.txt"
        ]
        return [line for part in read_text_lines(path) for line in part]

    association.colour_gwas_job(spark, awkward, str(tmp_path))
    white_lines = read_snp_list("white")
    assert (
        len(white_lines) > 1
        and len(read_snp_list("black")) > 1
        and read_snp_list("cream") == ["SNP_ID\tP_value"]
    )
    association.colour_gwas_job(
        spark, awkward, str(tmp_path), colours=["black"], threshold=1e-200
    )
    assert (
        read_snp_list("black") == ["SNP_ID\tP_value"]
        and read_snp_list("white") == white_lines
    )

    result_files = get_latest_files(spark, str(tmp_path), "results")
    cream_parts = read_text_lines(
        result_files[
            "GWAS_Q243_cream_coat_color.Q243_cream_coat_color.glm.logistic.hybrid"
        ]
    )
    assert len(result_files) == 8 and all(
        line.endswith("\tNA\tNA\tNA") for part in cream_parts for line in part[1:]
    )


def test_dataset_is_unpublished_when_trait_has_no_variants(spark, awkward, tmp_path):
    output = str(tmp_path / "output")
    datasets.dataset_export_job(spark, awkward, output)
    assert len(get_latest_files(spark, output, "datasets")) == 6
    (tmp_path / "SNP_red.txt").write_text(
        f"variant_id\n{brute_force.variants(awkward)[0]['snp_id']}\n"
    )
    datasets.dataset_export_job(
        spark, awkward, output, snp_lists=str(tmp_path / "SNP_red.txt")
    )
    assert list(get_latest_files(spark, output, "datasets")) == [
        "Dataset_Q243_red_coat_color.csv"
    ]


@pytest.mark.parametrize(
    ("job", "sql", "table", "timestamp"),
    [
        (lab.lab_calls_upsert, lab_sql.LATEST_CALLS, "lab_calls", "received_at"),
        (
            results.assoc_results_upsert,
            results_sql.LATEST_RESULTS,
            "assoc_results",
            "written_at",
        ),
    ],
    ids=["calls", "results"],
)
def test_monthly_loads_resume_from_first_incomplete_month(
    spark, awkward, tmp_path, job, sql, table, timestamp
):
    months = {row[timestamp].month for row in read_rows(awkward, table)}
    with stopped_after(Run, "write_table", 2, "rows"):
        job(spark, awkward, str(tmp_path))
    assert count_finished_runs(spark, tmp_path) == 1
    for _ in range(2):
        assert_same_rows(job(spark, awkward, str(tmp_path)), run_sql(awkward, sql))
        assert count_finished_runs(spark, tmp_path) == len(months)


def test_fileset_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    fileset_rows = read_rows(awkward, "filesets")
    output = str(tmp_path / "merged")
    for part in range(3):
        write_table(tmp_path, "filesets", fileset_rows[part::3])
        filesets.fileset_merge(spark, str(tmp_path), output)
    assert_same_rows(
        filesets.fileset_merge(spark, str(tmp_path), output),
        run_sql(awkward, filesets_sql.MERGED_CALLS),
    )
    assert count_finished_runs(spark, output) == 3


STREAMS = {
    lab_streams.stream_call_ingest: (lab_streams_sql.DAILY_CALL_COUNTS, ["lab_calls"]),
    lab_streams.stream_allele_frequencies: (
        lab_streams_sql.MARKER_FREQUENCIES,
        ["lab_calls"],
    ),
    lab_streams.stream_label_upsert: (lab_streams_sql.LATEST_LABELS, ["coat_answers"]),
    lab_streams.stream_trait_dosage_counts: (
        lab_streams_sql.DOGS_BY_LABEL_AND_DOSAGE,
        ["lab_calls", "coat_answers"],
    ),
    study_streams.stream_top_hits: (study_streams_sql.TOP_HITS, ["assoc_results"]),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_failure_between_merge_and_checkpoint_creates_no_duplicates(
    spark, awkward, tmp_path, job
):
    (sql, tables), output = STREAMS[job], str(tmp_path / "output")
    write_table(tmp_path, "panel_markers", read_rows(awkward, "panel_markers"))
    for name in tables:
        write_table(tmp_path, name, read_rows(awkward, name)[::2], parts=2)
    with stopped_after(MergedTable, "merge", 2):
        job(spark, str(tmp_path), output, files_per_batch=1)

    for name in tables:
        write_table(
            tmp_path,
            name,
            read_rows(awkward, name)[1::2] + read_rows(awkward, name)[:50],
        )
    assert_same_rows(job(spark, str(tmp_path), output), run_sql(awkward, sql))
    assert count_finished_runs(spark, output) == 3


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, awkward, tmp_path
):
    lab_streams.stream_call_ingest(spark, awkward, str(tmp_path / "first"))
    shutil.copytree(
        tmp_path / "first",
        tmp_path / "second",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(StreamingQueryException, match="restore that checkpoint"):
        lab_streams.stream_call_ingest(spark, awkward, str(tmp_path / "second"))
    assert count_finished_runs(spark, tmp_path / "second") == 1


def test_reloading_month_with_new_rows_replaces_its_quarantine(
    spark, awkward, tmp_path
):
    output = str(tmp_path / "output")
    calls = read_rows(awkward, "lab_calls")
    write_table(tmp_path, "panel_markers", read_rows(awkward, "panel_markers"))
    for part in range(2):
        write_table(tmp_path, "lab_calls", calls[part::2])
        latest_df = lab.lab_calls_upsert(spark, str(tmp_path), output)
    assert_same_rows(latest_df, run_sql(awkward, lab_sql.LATEST_CALLS))
    invalid_rows = run_sql(
        awkward,
        f"WITH {CURRENT_CALLS} SELECT call_id FROM judged_calls WHERE NOT is_valid",
    )
    expected = [
        row for call in calls if (row := {"call_id": call["call_id"]}) in invalid_rows
    ]
    assert_same_rows(
        read_side_table(spark, output, "quarantine", "call_id bigint"), expected
    )


def test_side_tables_are_resolved_from_latest_manifest_only(
    spark, tmp_path, monkeypatch
):
    table = MergedTable(spark, str(tmp_path), "id bigint", lambda df: df)
    for version in (0, 1, 1, 2, 3):
        if version == 2:
            (tmp_path / "run-000003").mkdir()
        table.merge(
            "feed",
            version,
            batch_df := spark.range(version, version + 1),
            {"copy": batch_df},
        )
    read_paths, read_text = [], Files.read_text
    monkeypatch.setattr(
        Files,
        "read_text",
        lambda files, path: read_paths.append(path) or read_text(files, path),
    )
    assert_same_rows(
        read_side_table(spark, str(tmp_path), "copy", "id bigint"),
        records(spark.range(4)),
    )
    assert read_paths == [f"{tmp_path}/run-000005/_manifest.json"]


def test_ingest_stores_every_call_once_as_valid_or_quarantined(
    spark, awkward, tmp_path
):
    lab_streams.stream_call_ingest(spark, awkward, str(tmp_path), files_per_batch=2)
    for name, condition in (("calls", "is_valid"), ("quarantine", "NOT is_valid")):
        expected = run_sql(
            awkward,
            f"WITH {CURRENT_CALLS} SELECT call_id FROM judged_calls WHERE {condition}",
        )
        assert_same_rows(
            read_side_table(spark, str(tmp_path), name, "call_id bigint"), expected
        )
    reasons_df = read_side_table(spark, str(tmp_path), "quarantine", "reason string")
    assert {row["reason"] for row in records(reasons_df)} == {
        "no_dog",
        "unknown_marker",
        "bad_dosage",
    }


def test_variant_stream_ingests_new_files_and_records_rejection_reasons(
    spark, awkward, tmp_path
):
    output = str(tmp_path / "output")
    for part in range(2):
        write_table(
            tmp_path, "variants", read_rows(awkward, "variants")[part::2], parts=2
        )
        passed_df = study_streams.stream_variant_filter(
            spark, str(tmp_path), output, files_per_batch=1
        )
    assert_same_rows(
        passed_df, run_sql(awkward, study_streams_sql.VARIANTS_READY_FOR_PRUNING)
    )

    stages = [
        brute_force.variants(awkward),
        brute_force.snps(awkward),
        brute_force.snps(awkward, 0.0016),
    ]
    n_raw, n_snp, n_maf, n_hwe = map(len, [*stages, brute_force.sound_snps(awkward)])
    status_counts = Counter(
        row["verdict"]
        for row in records(spark.read.parquet(f"{output}/screened.parquet"))
    )
    assert status_counts == {
        "snp": n_raw - n_snp,
        "maf": n_snp - n_maf,
        "hwe": n_maf - n_hwe,
        "passed": n_hwe,
    }
