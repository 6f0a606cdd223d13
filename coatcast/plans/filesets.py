"""Validate, import, merge and export genotype filesets in the PLINK binary formats."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, transform

from coatcast.functions.calls import unpack_dosages
from coatcast.functions.columns import blank_separated_fields, canonical_variant_id
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.cohort import Cohort, broadcast_full_cohort
from coatcast.operators.partitioning import (
    repartition_by_row_count,
    with_join_hint,
    skew_aware_join,
)
from coatcast.operators.quality import filter_common_snps
from coatcast.session import run_concurrently, output_folder
from coatcast.settings import MIN_MAF
from coatcast.sources import bed, pgen
from coatcast.sources.merged_table import MergedTable, read_side_table
from coatcast.sources.runs import Run
from coatcast.sources.tables import read_table, read_tables

# The precedence fields come first in the ``latest`` struct, so max() selects the highest-priority call.
_MERGED_SCHEMA = """iid string, snp_id string, n_calls bigint, lowest int, highest int,
    latest struct<delivered_at timestamp, fileset_id bigint, line_no bigint, slot int, dosage int>"""


def fileset_validation(spark: SparkSession, source: str) -> DataFrame:
    """Check every delivered fileset for missing files, invalid magic bytes, malformed lines and incorrect length."""
    validated = bed.validate_filesets(read_table(spark, source, "filesets"))
    return validated.select("fileset_id", "n_variants", "n_dogs", "status")


def fileset_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode valid filesets into a genotype table and a dog table, and quarantine invalid ones."""
    filesets = read_table(spark, source, "filesets")
    validated = bed.validate_filesets(filesets)
    rejected = validated.filter("status != 'ok'").selectExpr(
        *filesets.columns, "status AS reason"
    )
    with Run.start(spark, output) as run:
        *_, n_rejected = run_concurrently(
            spark,
            partial(
                run.write_table, "genotypes", bed.decode_fileset_variants(validated)
            ),
            partial(run.write_table, "fileset_dogs", bed.fileset_dogs(validated)),
            partial(run.write_table, "quarantine", rejected),
        )
        run.report("quarantined_filesets", n_rejected)
    return run.read_table("genotypes")


def fileset_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge valid filesets into one call per dog and SNP, with later deliveries taking precedence.

    The merge is incremental: the table tracks loaded filesets, so a rerun processes only new ones.
    """
    folder = output_folder(spark, output)
    table = MergedTable(
        spark, folder, _MERGED_SCHEMA, _merge_calls, keys=["iid", "snp_id"]
    )
    loaded_ids = with_join_hint(
        read_side_table(spark, folder, "loaded", "fileset_id bigint")
    )
    new_filesets = read_table(spark, source, "filesets").join(
        loaded_ids, "fileset_id", "left_anti"
    )
    validated, n_filesets = checkpoint_and_sum(
        bed.validate_filesets(new_filesets).drop("bim", "fam")
    )
    if n_filesets:
        load_log = validated.select("fileset_id", "status")
        n_calls = (
            validated.filter("status = 'ok'")
            .selectExpr("ifnull(sum(n_variants * n_dogs), 0)")
            .first()[0]
        )
        calls = _explode_calls(validated, n_calls)
        table.merge(
            "filesets",
            uuid.uuid4().hex,
            calls,
            beside={"loaded": load_log},
            row_count=n_calls,
        )
    return table.read().selectExpr(
        "iid",
        "snp_id",
        "latest.dosage",
        "n_calls",
        "ifnull(lowest < highest, false) AS conflict",
    )


def fileset_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_maf: float = MIN_MAF
) -> DataFrame:
    """Write the hard-filtered variants as one bed/bim/fam fileset per chromosome, and return the encoded records."""
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    cohort = _build_full_cohort(dogs)
    encoded = bed.encode_variants(filter_common_snps(variants, min_maf), cohort)
    with Run.start(spark, output) as run:
        bed.write_filesets(encoded, cohort, run / "filesets")
    return encoded.selectExpr(
        "variant_no", "chrom", "line_no", "bim_line", "hex(record) AS bed_hex"
    )


def compressed_fileset_exchange(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a genotype set as compressed pgen/pvar/psam filesets, then read back and return the variants.

    Each variant range is a self-contained fileset; other jobs can use ``sets/set-*.pgen`` as a source.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    with Run.start(spark, output) as run:
        path = pgen.write_pgen_sets(variants, _build_full_cohort(dogs), run / "sets")
    return read_table(spark, path, "variants").withColumn(
        "dosages", unpack_dosages("dosages")
    )


def compressed_fileset_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode valid pgen/pvar/psam filesets into a genotype table and a dog table, and quarantine invalid ones.

    A single corrupt record causes the whole fileset to be quarantined.
    """
    filesets = read_table(spark, source, "pgen_sets")
    validated = cut(pgen.validate_pgen_sets(filesets), columnar=True)
    corrupt = (
        pgen.decode_pgen_variants(validated)
        .filter("dosages IS NULL")
        .selectExpr("set_id", "'bad_record' AS reason")
    )
    rejected = with_join_hint(
        validated.filter("reason IS NOT NULL")
        .select("set_id", "reason")
        .union(corrupt.distinct())
    )
    valid_filesets = validated.join(rejected, "set_id", "left_anti")
    with Run.start(spark, output) as run:
        *_, n_rejected = run_concurrently(
            spark,
            partial(
                run.write_table, "genotypes", pgen.decode_pgen_variants(valid_filesets)
            ),
            partial(
                run.write_table, "fileset_dogs", pgen.parse_psam_dogs(valid_filesets)
            ),
            partial(run.write_table, "quarantine", filesets.join(rejected, "set_id")),
        )
        run.report("quarantined_sets", n_rejected)
    return run.read_table("genotypes")


def _build_full_cohort(dogs: DataFrame) -> Cohort:
    return broadcast_full_cohort(
        dogs, *(name for name in bed.FAM_FIELDS if name != "iid")
    )


def _explode_calls(validated: DataFrame, n_calls: int) -> DataFrame:
    """Explode valid filesets into ``n_calls`` rows, one per call, with the merged table's columns."""
    iids = transform(
        "fam_lines",
        lambda line: get(blank_separated_fields(line), bed.FAM_FIELDS.index("iid")),
    )
    dogs = validated.filter("status = 'ok'").select(
        "fileset_id", "delivered_at", iids.alias("iids")
    )
    variants = bed.decode_fileset_variants(validated).select(
        "fileset_id", "line_no", canonical_variant_id().alias("snp_id"), "dosages"
    )
    joined = repartition_by_row_count(
        skew_aware_join(variants, dogs, ["fileset_id"], "line_no"),
        n_calls,
        "fileset_id",
        "line_no",
    )
    calls = joined.selectExpr("*", "posexplode(iids) AS (slot, iid)")
    return calls.selectExpr(
        "iid",
        "snp_id",
        "int(dosages[slot]) AS lowest",
        "lowest AS highest",
        "bigint(lowest IS NOT NULL) AS n_calls",
        "if(n_calls = 1, struct(delivered_at, fileset_id, line_no, slot, lowest AS dosage), NULL) AS latest",
    )


def _merge_calls(calls: DataFrame) -> DataFrame:
    return calls.groupBy("iid", "snp_id").agg(
        F.sum("n_calls").alias("n_calls"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.max("latest").alias("latest"),
    )
