"""Check that job outputs have the expected bytes and are readable by downstream jobs."""

import csv
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from coatcast import limits
from coatcast.__main__ import find_jobs, main
from coatcast.functions.calls import unpack_dosages
from coatcast.plans import (
    association,
    datasets,
    filesets,
    phenotypes,
    quality,
    results,
    snp_lists,
)
from coatcast.sources.binary_files import write_files, write_parts
from coatcast.sources.runs import get_latest_files, latest_run
from coatcast.sources.tables import read_table
from coatcast.sources.text_files import read_lines
from tests import brute_force
from tests.awkward import encode_bed
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    read_text_lines,
    write_table,
)


def read_dog_slots(study: str) -> list[int]:
    return sorted(dog["slot"] for dog in read_rows(study, "dogs"))


def read_calls(spark, source: str) -> list[dict]:
    variants_df = read_table(spark, source, "variants").withColumn(
        "dosages", unpack_dosages("dosages")
    )
    return sorted(records(variants_df), key=lambda variant: variant["variant_no"])


def test_exported_filesets_match_expected_bytes_and_round_trip(
    spark, awkward, tmp_path, set_limits
):
    set_limits({limits.TASK_CELLS: 1500})
    filesets.fileset_export(spark, awkward, str(tmp_path))
    export_dir = Path(latest_run(spark, str(tmp_path)) / "filesets")
    common_snps = sorted(
        brute_force.snps(awkward, 0.0016),
        key=lambda v: (v["chrom"], v["pos"], v["variant_no"]),
    )
    expected = [
        {
            "chrom": v["chrom"],
            "snp": v["snp_id"],
            "dosages": [
                brute_force.get_dosage(v, slot) for slot in read_dog_slots(awkward)
            ],
        }
        for v in common_snps
    ]
    assert (export_dir / "chr2.bed").read_bytes() == encode_bed(
        [row["dosages"] for row in expected if row["chrom"] == "2"]
    )

    # A chromosome name containing a space is not a valid bim field, so that fileset is quarantined.
    imported_df = filesets.fileset_import(
        spark, str(export_dir), str(tmp_path / "imported")
    )
    assert_same_rows(
        imported_df.select(*expected[0]),
        [row for row in expected if " " not in row["chrom"]],
    )
    quarantine_df = latest_run(spark, str(tmp_path / "imported")).read_table(
        "quarantine"
    )
    assert [row["reason"] for row in records(quarantine_df)] == ["bad_line"]

    bed_rows = read_calls(spark, f"{export_dir}/chr[12].bed")
    assert [row["dosages"] for row in bed_rows] == [
        row["dosages"] for row in expected if row["chrom"] in "12"
    ]


def test_rejects_bed_file_with_wrong_length(spark, tmp_path):
    (tmp_path / "set.fam").write_text("0 a 0 0 1 -9\n\n0 b 0 0 2 55.5\n")
    (tmp_path / "set.bim").write_text("1 x 0 5 A C\n1 y 0 6 A C\n")
    (tmp_path / "set.bed").write_bytes(encode_bed([[0, 1]]))
    dogs = records(
        read_table(spark, f"{tmp_path}/set.bed", "dogs").select(
            "iid", "slot", "height_cm"
        )
    )
    assert_same_rows(
        dogs,
        [
            {"iid": "a", "slot": 0, "height_cm": -9.0},
            {"iid": "b", "slot": 1, "height_cm": 55.5},
        ],
    )
    with pytest.raises(PySparkException, match="no bed file of 2 variants and 2 dogs"):
        read_calls(spark, f"{tmp_path}/set.bed")


def test_large_files_are_written_in_bounded_parts(spark, tmp_path):
    fragments_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 95, 'large', 'small') AS name",
        "99 - id AS place",
        "binary(lpad(id, 3)) AS content",
    )
    parts = records(write_parts(fragments_df, str(tmp_path / "parts"), 8))
    assert (
        max(Path(part["path"].removeprefix("file:")).stat().st_size for part in parts)
        == 8 * 3
    )
    write_files(fragments_df, str(tmp_path), 8)
    assert (tmp_path / "large").read_text().split() == [
        str(number) for number in reversed(range(95))
    ]


def test_pgen_round_trip_preserves_variants_and_dogs(spark, study, tmp_path):
    slots = read_dog_slots(study)
    variants = read_rows(study, "variants")
    expected = [
        variant | {"dosages": [brute_force.get_dosage(variant, slot) for slot in slots]}
        for variant in variants
    ]
    assert_same_rows(
        filesets.compressed_fileset_exchange(spark, study, str(tmp_path)), expected
    )
    dogs = records(
        read_table(
            spark, latest_run(spark, str(tmp_path)) / "sets/set-*.pgen", "dogs"
        ).orderBy("slot")
    )
    source_dogs = sorted(read_rows(study, "dogs"), key=lambda dog: dog["slot"])
    assert [(dog["iid"], dog["sex"]) for dog in dogs] == [
        (dog["iid"], dog["sex"]) for dog in source_dogs
    ]


def test_variants_exceeding_one_index_block_are_split_across_filesets(spark, tmp_path):
    site = {"chrom": "1", "snp": ".", "ref_allele": "A", "alt_allele": "C"}
    variants = [
        site | {"variant_no": i, "pos": i, "dosages": [i % 3, 0, i % 7 % 3]}
        for i in range(66_000)
    ]
    write_table(tmp_path, "variants", variants, parts=8)
    dogs = [
        dict(iid=str(i), slot=i, fid="0", father="0", mother="0", sex=0)
        for i in range(3)
    ]
    write_table(tmp_path, "dogs", dogs)
    actual = records(
        filesets.compressed_fileset_exchange(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    )
    assert [
        path.read_text().count("NO=") for path in sorted(tmp_path.rglob("*.pvar"))
    ] == [65_536, 464]
    assert {row["pos"]: row["dosages"] for row in actual} == {
        row["pos"]: row["dosages"] for row in variants
    }


def test_reads_third_party_pgen_record_types(spark, tmp_path):
    """Read a hand-built file with a 4-bit index: uncompressed, LD-compressed (one diff) and inverted LD records."""
    payloads = [bytes([0b11100100, 0b01]), bytes([1, 4, 0b10]), bytes([0])]
    index = bytes([0x20, 0x03]) + bytes(map(len, payloads))
    header = b"\x6c\x1b\x10" + struct.pack("<IIBQ", 3, 5, 0x40, 20 + len(index))
    (tmp_path / "set.pgen").write_bytes(header + index + b"".join(payloads))
    (tmp_path / "set.pvar").write_text(
        "##note\n#CHROM\tPOS\tID\tREF\tALT\n" + "7\t10\tx\tA\tG\n" * 3
    )
    actual = [
        (row["variant_no"], row["dosages"])
        for row in read_calls(spark, f"{tmp_path}/set.pgen")
    ]
    assert actual == [
        (1, [0, 1, 2, None, 1]),
        (2, [0, 1, 2, None, 2]),
        (3, [2, 1, 0, None, 1]),
    ]


def test_line_numbers_are_preserved_across_splits(spark, tmp_path, set_limits):
    set_limits({limits.GROUP_ROWS: 20_000})
    (tmp_path / "a+b c").mkdir()
    (tmp_path / "a+b c" / "long.txt").write_text(
        "".join(f"{i} {'x' * 30}\r\n" for i in range(1, 40_001))
    )
    lines = records(read_lines(spark, [str(tmp_path)]))
    assert len(lines) == 40_000 and all(
        line["line"] == f"{line['line_no']} {'x' * 30}\r" for line in lines
    )
    assert {line["file_path"] for line in lines} == {f"file:{tmp_path}/a+b c/long.txt"}


def test_accepts_other_integer_widths_and_naive_timestamps(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12, 0, 0, 5)
    int_values = {"call_id": 1, "dog_id": 2, "marker_id": 3, "dosage": 0, "chip_id": 4}
    columns = {
        name: pa.array([value], pa.int16()) for name, value in int_values.items()
    }
    pq.write_table(
        pa.table(columns | {"called_at": [noon], "received_at": [noon]}),
        tmp_path / "lab_calls.parquet",
    )
    timestamps = dict.fromkeys(("called_at", "received_at"), noon.replace(tzinfo=UTC))
    assert_same_rows(
        read_table(spark, str(tmp_path), "lab_calls"), [int_values | timestamps]
    )


def test_phenotype_import_keeps_string_ids_and_reads_traits_from_header(
    spark, tmp_path
):
    header = "#IID\tQ243_merle_coat_color\tQ243_white_or_cream_coat_color\n"
    (tmp_path / "sheet.tsv").write_text(
        header + "007\t1\t1\n7\t0\t1\n7\t1.0\tNA\n7 \t-9\t0\nNA\t0\t\nx\t0.5\t1\n"
    )
    labels = {
        "007": (1, False),
        "7": (None, True),
        "7 ": (None, False),
        "NA": (0, False),
        "x": (None, False),
    }
    expected = [
        dict(iid=iid, trait="merle", label=label, conflict=conflict)
        for iid, (label, conflict) in labels.items()
    ]
    assert_same_rows(
        phenotypes.phenotype_tsv_import(spark, str(tmp_path / "sheet.tsv")), expected
    )

    (tmp_path / "other.tsv").write_text("IID\tblack\n1\t1\n")
    with pytest.raises(ValueError, match="must begin with the column #IID"):
        phenotypes.phenotype_tsv_import(spark, str(tmp_path / "other.tsv"))


def test_each_job_reads_upstream_output(spark, data_folder, tmp_path):
    study = str(data_folder / "sf0.001")
    filtered_dir, pruned_dir, gwas_dir, export_dir = (
        str(tmp_path / name) for name in ("hard", "ready", "tested", "exported")
    )
    quality.hard_filter_job(spark, study, filtered_dir)
    quality.situational_filter_job(spark, filtered_dir, pruned_dir)
    counts = (
        latest_run(spark, filtered_dir).reports["variant_counts"]
        | latest_run(spark, pruned_dir).reports["variant_counts"]
    )
    stages = [
        brute_force.variants(study),
        brute_force.snps(study),
        brute_force.snps(study, 0.0016),
    ]
    stages += [brute_force.sound_snps(study), brute_force.kept_snps(study)]
    assert list(counts.values()) == list(map(len, stages))
    retained_snps = [
        (variant["snp_id"], variant["dosages"])
        for variant in brute_force.kept_snps(study)
    ]
    assert [
        (row["snp"], row["dosages"]) for row in read_calls(spark, pruned_dir)
    ] == retained_snps

    association.colour_gwas_job(spark, pruned_dir, gwas_dir, phenotypes=study)
    hits = records(
        latest_run(spark, gwas_dir)
        .read_table("tests")
        .filter("p < 0.05")
        .select("trait", "snp_id", "p")
    )
    assert_same_rows(results.significant_snp_lists(spark, gwas_dir), hits, 0)
    assert_same_rows(
        snp_lists.snp_list_import(spark, gwas_dir).drop("n_lines"), hits, 0
    )

    rows = records(
        datasets.dataset_export_job(
            spark, pruned_dir, export_dir, phenotypes=study, snp_lists=gwas_dir
        )
    )
    expected = []
    for row in rows:
        significant_ids = {
            hit["snp_id"] for hit in hits if hit["trait"] == row["trait"]
        }
        names = [name for name, _ in retained_snps if name in significant_ids]
        features = [dosage for _, dosage in sorted(zip(names, row["features"]))]
        expected.append(
            {
                "trait": row["trait"],
                "dog_id": row["dog_id"],
                "label": row["label"],
                "features": features,
            }
        )
    assert_same_rows(
        datasets.dataset_csv_import(spark, export_dir).drop("line_id"), expected
    )


def test_dataset_parts_are_plain_csv_with_quoted_ids(
    spark, awkward, tmp_path, set_limits
):
    set_limits({limits.TASK_CELLS: 3000})
    rows = records(
        datasets.dataset_export_job(spark, awkward, str(tmp_path)).filter(
            "trait = 'black'"
        )
    )
    parts = read_text_lines(
        get_latest_files(spark, str(tmp_path), "datasets")[
            "Dataset_Q243_black_coat_color.csv"
        ]
    )
    tables = [list(csv.reader(part)) for part in parts]
    assert len(tables) > 1 and all(table[0] == tables[0][0] for table in tables)
    assert (
        tables[0][0][:2] == ["dog_id", "Q243_black_coat_color"]
        and len(tables[0][0]) == 2 + rows[0]["snp_count"]
    )
    values = [(row["dog_id"], row["label"], *row["features"]) for row in rows]
    fields = [
        ["" if value is None else str(value) for value in line] for line in values
    ]
    assert sorted(line for table in tables for line in table[1:]) == sorted(fields)

    reports = latest_run(spark, str(tmp_path)).reports
    assert reports["skipped"] == {
        "yellow": "no_variants",
        "grey_or_blue": "no_variants",
    }
    assert list(reports["snp_counts"].values()) == sorted(
        reports["snp_counts"].values(), reverse=True
    )


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (snp_lists.snp_list_import, {"other_name", "no_id_column", "field_count"}),
        (
            datasets.dataset_csv_import,
            {"other_name", "column_missing", "field_count", "no_dog_id"},
        ),
    ],
)
def test_imports_record_quarantine_reasons(spark, awkward, tmp_path, job, reasons):
    job(spark, awkward, str(tmp_path))
    assert {
        row["reason"]
        for row in records(latest_run(spark, str(tmp_path)).read_table("quarantine"))
    } == reasons


def test_cli_runs_job_with_settings(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("coatcast.__main__.build_session", lambda: spark)
    main(
        [
            "hard_filter_job",
            awkward,
            f"output={tmp_path}/set",
            "min_maf=0.4",
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == len(
        brute_force.snps(awkward, 0.4)
    )
    assert {"ld_pairs", "stream_top_hits"} < find_jobs().keys()
    with pytest.raises(SystemExit):
        main(["hard_filter_job", awkward, "maf=0.4"])
