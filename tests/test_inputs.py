"""Test result files, phenotype sheets, and the outputs of import and streaming jobs as job inputs."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from coatcast.plans import (
    association,
    datasets,
    filesets,
    phenotypes,
    quality,
    results,
    tuning,
)
from coatcast.settings import COLOURS
from coatcast.sources.runs import get_latest_files, latest_run
from coatcast.streaming.study import stream_variant_filter
from tests import brute_force
from tests.awkward import encode_bed, numbered_lines
from tests.support import (
    assert_same_rows,
    read_rows,
    records,
    read_tsv_rows,
    write_table,
)
from tests.test_classifiers import majority_f1

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def test_result_import_resolves_columns_by_name_and_quarantines_malformed_files(
    spark, tmp_path
):
    files = {
        "a/GWAS_tan.x.glm.y": [
            "#CHROM\tPOS\tID\tOBS_CT\tOR\tP\r",
            "1\t007\tone\t9\t2.5e0\t0.01\r",
            "1\t5\tcut",
            "",
        ],
        "b/GWAS_tan.x.glm.y": [
            "P\tOR\tID\tP\tPOS\tOBS_CT",
            "NA\tinf\t.\t1\t-5\t1234567890",
            "\t1e999\t a\t1\t5.0\t 1",
        ],
        "c/GWAS_tan.x.glm.y": ["#ID\tP", "two\t0.02", "two\t0.02"],
        "d/GWAS_tan.x.glm.y": ["ID P", "three 0.01"],
        "e/GWAS_tan.x.glm.y": [None, "ID\tP", "four\t0.01"],
        "notes.txt": ["ID\tP"],
    }
    write_table(
        tmp_path,
        "result_lines",
        [line | {"written_at": NOON} for line in numbered_lines(files)],
    )
    imported_df = results.result_text_import(
        spark, str(tmp_path), str(tmp_path / "out")
    ).orderBy("file_path")
    assert [tuple(row.values())[2:-1] for row in records(imported_df)] == [
        ("1", 7, "one", 9, 2.5, "0.01"),
        (None, None, None, None, None, "NA"),
        (None, None, " a", None, None, ""),
        *[(None, None, "two", None, None, "0.02")] * 2,
    ]
    reasons = records(
        latest_run(spark, str(tmp_path / "out"))
        .read_table("quarantine")
        .groupBy("reason")
        .count()
    )
    expected_counts = {
        "field_count": 2,
        "no_id_or_p_column": 2,
        "no_header": 2,
        "other_name": 1,
    }
    assert {row["reason"]: row["count"] for row in reasons} == expected_counts
    hits = [
        {"trait": "tan", "snp_id": "one", "p": 0.01},
        {"trait": "tan", "snp_id": "two", "p": 0.02},
    ]
    assert_same_rows(results.significant_snp_lists(spark, str(tmp_path / "out")), hits)


def test_dataset_export_reads_snp_lists_built_from_result_files(
    spark, data_folder, tmp_path
):
    study = str(data_folder / "sf0.001")
    output = str(tmp_path / "lists")
    import_dir = str(tmp_path / "imported")
    rows = records(
        tuning.result_files_to_lists_job(spark, study, output, list_prefix="Best_")
    )
    results.result_text_import(spark, study, import_dir)
    hits = [{name: row[name] for name in ("trait", "snp_id", "p")} for row in rows]
    assert_same_rows(
        results.significant_snp_lists(spark, import_dir, threshold=0.1), hits
    )
    run = latest_run(spark, output)
    trained_traits = {
        row["trait"] for row in records(run.read_table("scores").filter("best_overall"))
    }
    assert (
        run.reports["winner"]["mean_f1"]
        > majority_f1(study, list(trained_traits)) + 0.15
    )
    assert all(run.reports["winner"].items() <= row.items() for row in rows)
    assert all(row["listed"] == (row["p"] < row["threshold"]) for row in rows)
    assert not set(run.reports["traits_without_results"]) & {
        row["trait"] for row in rows
    }

    list_files = get_latest_files(spark, output, "snp_lists")
    counts = {}
    for colour in COLOURS:
        p_by_snp = {
            row["snp_id"]: row["p"]
            for row in rows
            if row["trait"] == colour and row["listed"]
        }
        written = read_tsv_rows(
            list_files[f"Best_SNP_Q243_{colour}_coat_color.txt"], P_value=float
        )
        assert {row["SNP_ID"]: row["P_value"] for row in written} == p_by_snp
        counts[colour] = sum(
            variant["snp_id"] in p_by_snp for variant in brute_force.variants(study)
        )
    exported = records(
        datasets.dataset_export_job(spark, study, snp_lists=output, list_prefix="Best_")
    )
    assert {row["trait"]: row["snp_count"] for row in exported} == {
        trait: n for trait, n in counts.items() if n
    }


def test_sheet_gwas_infers_regression_type_from_trait_values(
    spark, data_folder, tmp_path
):
    study = str(data_folder / "sf0.001")
    sheet = tmp_path / "sheet.tsv"
    output = str(tmp_path / "out")
    dogs = [
        dog | {"spotted": i % 3 % 2, "tan": math.sin(i)}
        for i, dog in enumerate(read_rows(study, "dogs")[:200])
    ]
    lines = [
        f"{dog['iid']}\t{dog['spotted']}\t{dog['tan']}\t1" for dog in dogs + dogs[:9]
    ]
    lines += [
        f"{dogs[0]['iid']}\t1\t5\t0",
        f"{dogs[1]['iid']}\t-9\tinf\tNA",
        f"{dogs[2]['iid']}\tNaN\t-9.0\t",
    ]
    sheet.write_text(
        "\n".join(
            [
                "#IID\tspotted\tQ243_tan_coat_color\tQ243_white_or_cream_coat_color",
                *lines,
            ]
        )
    )
    expected = []
    defaults = dict.fromkeys(
        ("trait", "variant_no", "kind", "obs_ct", "fit", "odds_ratio", "beta")
    )
    for variant in brute_force.variants(study):
        logistic = brute_force.logistic_test(
            brute_force.observations(variant, dogs[1:], "spotted")
        )
        linear = brute_force.linear_test(
            brute_force.observations(variant, dogs[1:], "tan")
        )
        linear |= {
            "trait": "tan",
            "kind": "measured",
            "fit": "none" if linear["p"] is None else "linear",
        }
        for result in (logistic | {"trait": "spotted", "kind": "binary"}, linear):
            variant_fields = {
                "variant_no": variant["variant_no"],
                "significant": brute_force.is_significant(result),
            }
            expected.append(defaults | result | variant_fields)
    assert_same_rows(
        association.sheet_gwas_job(spark, study, output, phenotypes=str(sheet)),
        expected,
        1e-7,
    )

    linear_rows = [
        {name: row[name] for name in ("variant_no", "obs_ct", "beta", "se", "p")}
        for row in expected[1::2]
    ]
    assert_same_rows(
        association.linear_gwas(spark, study, measure="tan", phenotypes=str(sheet)),
        linear_rows,
        1e-7,
    )
    counts = {
        row["trait"]: sum(r["significant"] for r in expected[i::2])
        for i, row in enumerate(expected[:2])
    }
    list_files = get_latest_files(spark, output, "snp_lists")
    result_files = get_latest_files(spark, output, "results")
    assert latest_run(spark, output).reports["significant_snps"] == counts
    assert list(list_files) == ["SNP_spotted.txt", "SNP_Q243_tan_coat_color.txt"]
    assert [len(read_tsv_rows(path)) for path in list_files.values()] == list(
        counts.values()
    )
    written = read_tsv_rows(
        result_files["GWAS_Q243_tan_coat_color.Q243_tan_coat_color.glm.linear"],
        BETA=float,
    )
    assert_same_rows(
        [{"beta": row["BETA"]} for row in written],
        [{"beta": row["beta"]} for row in linear_rows],
        1e-7,
    )
    with pytest.raises(ValueError, match="no column for"):
        association.sheet_gwas_job(
            spark,
            study,
            phenotypes=str(sheet),
            traits=["Q243_tan_coat_color", "striped"],
        )


def test_linear_gwas_accepts_any_numeric_dog_column(spark, awkward, tmp_path):
    dogs_df = spark.read.parquet(f"{awkward}/dogs.parquet")
    dogs_df.withColumns(
        {"weight": col("height_cm"), "height_cm": lit(1.0)}
    ).write.parquet(f"{tmp_path}/dogs.parquet")
    write_table(tmp_path, "variants", read_rows(awkward, "variants"))
    expected = records(association.linear_gwas(spark, awkward))
    assert_same_rows(
        association.linear_gwas(spark, str(tmp_path), measure="weight"), expected
    )


def test_pruning_accepts_streamed_variants(spark, awkward, tmp_path):
    stream_variant_filter(spark, awkward, str(tmp_path))
    retained_df = (
        quality.situational_filter_job(spark, str(tmp_path))
        .filter("kept")
        .select("variant_no")
    )
    assert_same_rows(
        retained_df,
        [
            {"variant_no": variant["variant_no"]}
            for variant in brute_force.kept_snps(awkward)
        ],
    )


def test_gwas_accepts_imported_sheet_as_phenotypes(spark, awkward, tmp_path):
    phenotypes.phenotype_tsv_import(spark, awkward, str(tmp_path))
    expected = records(association.colour_gwas_job(spark, awkward))
    assert_same_rows(
        association.colour_gwas_job(spark, awkward, phenotypes=str(tmp_path)), expected
    )


def test_imported_filesets_are_merged_only_if_dogs_match(spark, tmp_path):
    def write_fileset(fileset_id: int, dogs: str, calls: list[list[int]]) -> None:
        texts = {
            "fam": "".join(f"0 {dog} 0 0 1 -9\n" for dog in dogs),
            "bim": f"{fileset_id} x 0 5 A C\n" * len(calls),
        }
        row = {
            "fileset_id": fileset_id,
            "stem": str(fileset_id),
            "bed": encode_bed(calls),
            "delivered_at": NOON,
        }
        write_table(tmp_path, "filesets", [row | texts])

    def run_hard_filter(selector: str = "") -> list[tuple]:
        return sorted(
            quality.hard_filter_job(spark, f"{tmp_path}/out{selector}")
            .select("variant_no", "maf")
            .collect()
        )

    write_fileset(1, "ab", [[0, 0], [0, 1]])
    write_fileset(2, "ab", [[1, 1]])
    filesets.fileset_import(spark, str(tmp_path), f"{tmp_path}/out")
    assert run_hard_filter() == [(2, 0.25), (3, 0.5)]
    write_fileset(3, "cdef", [[0, 0, 0, 1]])
    filesets.fileset_import(spark, str(tmp_path), f"{tmp_path}/out")
    assert run_hard_filter("#3") == [(1, 0.125)]
    with pytest.raises(ValueError, match="do not all list the same dogs"):
        run_hard_filter()
