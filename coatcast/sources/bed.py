"""Read and write PLINK binary filesets: bed (genotype calls), bim (variants) and fam (dogs).

After three magic bytes, a bed file holds one record per variant, with two bits per dog. Small
filesets are processed as rows of the ``filesets`` table; large ones are read in byte ranges.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    format_string,
    lit,
    raise_error,
    split,
    substring,
    url_encode,
    when,
    xxhash64,
)

from coatcast.functions.calls import (
    MISSING,
    to_binary_array,
    decode_by_dog_count,
    to_byte_matrix,
    to_call_matrix,
    dosage_array,
    pack_2bit_codes,
    packed_array,
    unpack_2bit_codes,
)
from coatcast.functions.columns import blank_separated_fields, canonical_variant_id
from coatcast.limits import TASK_CELLS
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.cohort import ALL_DOGS_TRAIT, Cohort
from coatcast.operators.frames import compute_once, build_output_schema, union_all
from coatcast.operators.partitioning import (
    repartition_for_compute,
    repartition_and_group,
)
from coatcast.operators.ranking import with_rank
from coatcast.operators.reshape import variants_per_task
from coatcast.sources.binary_files import open_in_task, write_files
from coatcast.sources.text_files import read_lines

# Format constants: the bed magic bytes, the dosage for each two-bit code, and the fields of
# bim and fam lines.
MAGIC = bytes.fromhex("6c1b01")
_CODE_TO_DOSAGE = np.array([2, MISSING, 1, 0], np.uint8)
_BIM_FIELDS = ("chrom", "snp", "map_distance", "pos", "alt_allele", "ref_allele")
FAM_FIELDS = ("fid", "iid", "father", "mother", "sex", "height_cm")

_FIELD_TYPES = {"pos": "bigint", "sex": "int", "height_cm": "double"}
_FIELD, _GAP = r"[^ \t\r]+", r"[ \t\r]"
_BIM_LINE_PATTERN = (
    rf"\A{_GAP}*({_FIELD}{_GAP}+){{3}}[0-9]{{1,18}}({_GAP}+{_FIELD}){{2}}{_GAP}*\z"
)
_FAM_LINE_PATTERN = rf"\A{_GAP}*({_FIELD}{_GAP}+){{5}}{_FIELD}{_GAP}*\z"


def validate_filesets(filesets: DataFrame) -> DataFrame:
    """Add the non-blank ``bim_lines`` and ``fam_lines``, their counts, and the first failed check as ``status``."""

    def split_non_blank_lines(column: str) -> Column:
        return F.filter(split(column, "\n"), lambda line: line.rlike(_FIELD))

    def all_match(column: str, pattern: str) -> Column:
        return forall(column, lambda line: line.rlike(pattern))

    with_counts = compute_once(
        filesets,
        bim_lines=split_non_blank_lines("bim"),
        fam_lines=split_non_blank_lines("fam"),
    ).selectExpr(
        "*",
        "bigint(array_size(bim_lines)) AS n_variants",
        "bigint(array_size(fam_lines)) AS n_dogs",
    )
    status = (
        when(
            expr("bed IS NULL OR bim_lines IS NULL OR fam_lines IS NULL"),
            "file_missing",
        )
        .when(substring("bed", 1, len(MAGIC)) != lit(MAGIC), "bad_magic")
        .when(
            ~(
                all_match("bim_lines", _BIM_LINE_PATTERN)
                & all_match("fam_lines", _FAM_LINE_PATTERN)
            ),
            "bad_line",
        )
        .when(
            expr(f"length(bed) != {len(MAGIC)} + n_variants * ((n_dogs + 3) div 4)"),
            "bad_length",
        )
        .otherwise("ok")
    )
    return compute_once(with_counts, status=status)


def decode_fileset_variants(validated_filesets: DataFrame) -> DataFrame:
    """Return one row per bim line of the valid filesets, with its ``line_no`` and decoded ``dosages``.

    Records are repartitioned while still packed, so a very large fileset does not cause task skew.
    """
    records_col = arrow_udf(_split_records, "array<binary>")("bed", "n_variants").alias(
        "record"
    )
    records = (
        validated_filesets.filter("status = 'ok' AND n_variants > 0")
        .select("fileset_id", "n_dogs", col("bim_lines").alias("line"), records_col)
        .selectExpr(
            "fileset_id",
            "n_dogs",
            "posexplode(arrays_zip(line, record)) AS (index, variant)",
        )
        .select("fileset_id", "n_dogs", "index", "variant.*")
    )
    return _with_fields(
        repartition_for_compute(records, "fileset_id", "index"), _BIM_FIELDS
    ).select(
        "fileset_id",
        expr("index + 1L AS line_no"),
        "chrom",
        "snp",
        "pos",
        "ref_allele",
        "alt_allele",
        arrow_udf(_decode_records, "array<tinyint>")("record", "n_dogs").alias(
            "dosages"
        ),
    )


def fileset_dogs(validated_filesets: DataFrame) -> DataFrame:
    """Return one row per fam line of the valid filesets, with its index into that fileset's dosages as ``slot``."""
    lines = validated_filesets.filter("status = 'ok'").selectExpr(
        "fileset_id", "posexplode(fam_lines) AS (slot, line)"
    )
    return _with_fields(lines, FAM_FIELDS).selectExpr(
        "fileset_id", "bigint(slot) AS slot", *FAM_FIELDS
    )


def read_fileset_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the bed, bim and fam files under ``paths`` as the ``filesets`` table, one row per file stem."""
    files = spark.read.load(
        list(paths),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{bed,bim,fam}",
    )
    content_cols = [
        expr(f"max(if(path LIKE '%.{ext}', content, NULL)) AS {ext}")
        for ext in ("bed", "bim", "fam")
    ]
    return (
        files.groupBy(expr("left(path, length(path) - 4) AS stem"))
        .agg(*content_cols, F.max("modificationTime").alias("delivered_at"))
        .withColumns({"bim": expr("string(bim)"), "fam": expr("string(fam)")})
        .withColumn("fileset_id", xxhash64("stem", "delivered_at"))
    )


def read_dogs(spark: SparkSession, bed_path: str) -> DataFrame:
    """Read the ``dogs`` table from the filesets matching ``bed_path``. They must all contain the same dogs."""
    lines = _read_records(
        spark, bed_path.removesuffix("bed") + "fam", FAM_FIELDS, _FAM_LINE_PATTERN
    )
    return require_matching_dogs(
        lines.selectExpr("file_path", *FAM_FIELDS, "place - 1 AS slot"),
        "file_path",
        bed_path,
    )


def require_matching_dogs(dogs: DataFrame, fileset_col: str, source: str) -> DataFrame:
    """Deduplicate dogs across the filesets identified by ``fileset_col``. Raise ValueError if their dogs differ."""
    unique_dogs = dogs.groupBy("slot", *FAM_FIELDS).agg(F.count("*").alias("sets"))
    unique_dogs, mismatches = checkpoint_and_sum(
        unique_dogs, col("sets") != dogs.select(fileset_col).distinct().count()
    )
    if mismatches:
        raise ValueError(
            f"The sets in {source} do not all list the same dogs in the same order."
        )
    return unique_dogs.drop("sets")


def read_variants(spark: SparkSession, bed_path: str) -> DataFrame:
    """Read the ``variants`` table from filesets of any size, e.g. ``chr*.bed``. Each task reads its own byte range."""
    dog_count = read_dogs(spark, bed_path).count()
    record_size = (dog_count + 3) // 4
    variants_per_range = max(1, TASK_CELLS.of(spark) // max(1, dog_count))
    lines = _read_records(
        spark, bed_path.removesuffix("bed") + "bim", _BIM_FIELDS, _BIM_LINE_PATTERN
    ).selectExpr(
        "*",
        "line_id AS variant_no",
        f"(place - 1) div {variants_per_range} AS range_no",
    )
    variant_cols = ["variant_no", "chrom", "pos", "snp", "ref_allele", "alt_allele"]

    def read_range(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        bim_path, first_rank, variant_count = (
            rows[name][0].as_py() for name in ("file_path", "place", "group_size")
        )
        with open_in_task(bim_path.removesuffix("bim") + "bed") as file:
            if (
                file.read(len(MAGIC)) != MAGIC
                or file.size() != len(MAGIC) + variant_count * record_size
            ):
                raise ValueError(
                    f"{bim_path} has no bed file of {variant_count} variants and {dog_count} dogs."
                )
            records = file.read_at(
                rows.num_rows * record_size, len(MAGIC) + (first_rank - 1) * record_size
            )
        codes = unpack_2bit_codes(
            np.frombuffer(records, np.uint8).reshape(rows.num_rows, record_size)
        )[:, :dog_count]
        return rows.select(variant_cols).append_column(
            "dosages", packed_array(_CODE_TO_DOSAGE.take(codes))
        )

    schema = build_output_schema(lines, variant_cols, "dosages binary")
    return repartition_and_group(lines, "file_path", "range_no").applyInArrow(
        read_range, schema
    )


def encode_variants(variants: DataFrame, cohort: Cohort) -> DataFrame:
    """Encode each variant as a ``bim_line`` and bed ``record``, with its ``line_no`` in its chromosome's fileset."""

    @arrow_udf("binary")
    def encode_bed_record(dosages: pa.Array) -> pa.Array:
        codes = (
            _CODE_TO_DOSAGE.argsort()
            .astype(np.uint8)
            .take(to_call_matrix(dosages, cohort.value[ALL_DOGS_TRAIT].slot))
        )
        return to_binary_array(pack_2bit_codes(codes, 0))

    line = concat_ws(
        "\t",
        "chrom",
        canonical_variant_id(),
        lit("0"),
        expr("string(pos)"),
        "alt_allele",
        "ref_allele",
    )
    encoded = variants.select(
        "variant_no",
        "chrom",
        "pos",
        line.alias("bim_line"),
        encode_bed_record("dosages").alias("record"),
    )
    ranked = with_rank(encoded, ["chrom"], ["pos", "variant_no"])
    return cut(
        ranked.selectExpr(
            "variant_no", "chrom", "place AS line_no", "bim_line", "record"
        )
    )


def write_filesets(encoded_variants: DataFrame, cohort: Cohort, folder: str) -> None:
    """Write ``chr<chrom>.bed``, ``.bim`` and ``.fam`` files from the output of :func:`encode_variants`."""

    def build_fragments(
        df: DataFrame, extension: str, order_expr: str, content: Column
    ) -> DataFrame:
        file_name = concat(lit("chr"), url_encode("chrom"), lit(f".{extension}")).alias(
            "name"
        )
        return df.select(
            file_name, expr(f"{order_expr} AS place"), content.alias("content")
        )

    first_variants = encoded_variants.filter("line_no = 1")
    fragments = [
        build_fragments(
            first_variants,
            "fam",
            "0L",
            lit(format_dog_lines(cohort, FAM_FIELDS, unknown="-9").encode()),
        ),
        build_fragments(first_variants, "bed", "0L", lit(MAGIC)),
        build_fragments(encoded_variants, "bed", "line_no", col("record")),
        build_fragments(
            encoded_variants,
            "bim",
            "line_no",
            concat("bim_line", lit("\n")).cast("binary"),
        ),
    ]
    write_files(
        union_all(fragments),
        folder,
        max(1, variants_per_task(encoded_variants, cohort) // 4),
    )


def format_dog_lines(cohort: Cohort, fields: Sequence[str], unknown: str) -> str:
    """Format the cohort as one tab-separated line per dog, ordered by slot."""
    dogs = cohort.value[ALL_DOGS_TRAIT][list(fields)].tolist()

    def format_value(value: object) -> str:
        return (
            unknown
            if isinstance(value, float) and not np.isfinite(value)
            else str(value)
        )

    return "".join("\t".join(map(format_value, dog)) + "\n" for dog in dogs)


def _with_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    field_exprs = [
        f"try_cast(get(fields, {index}) AS {_FIELD_TYPES.get(name, 'string')}) AS {name}"
        for index, name in enumerate(field_names)
    ]
    return lines.withColumn("fields", blank_separated_fields("line")).selectExpr(
        "*", *field_exprs
    )


def _read_records(
    spark: SparkSession, path: str, field_names: Sequence[str], pattern: str
) -> DataFrame:
    """Parse non-blank lines into fields, with their rank in the file as ``place``. Malformed lines raise an error."""
    lines = read_lines(spark, [path]).filter(col("line").rlike(_FIELD))
    parse_error = raise_error(
        format_string("Line %d of %s is broken.", "line_no", "file_path")
    )
    validated = lines.withColumn(
        "line", when(col("line").rlike(pattern), col("line")).otherwise(parse_error)
    )
    ranked = with_rank(validated, ["file_path"], ["line_no"])
    return _with_fields(ranked, field_names).select(
        "file_path", "line_id", "place", "group_size", *field_names
    )


def _split_records(files: pa.Array, variant_counts: pa.Array) -> pa.Array:
    """Split each bed file into a list of records. A substring per record would copy the whole file each time."""
    counts = variant_counts.to_pylist()
    payloads = (
        np.frombuffer(file.as_buffer(), np.uint8)[len(MAGIC) :] for file in files
    )
    records = [
        to_binary_array(payload.reshape(count, -1))
        for payload, count in zip(payloads, counts)
    ]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *counts], dtype=np.int32), pa.concat_arrays(records)
    )


def _decode_records(records: pa.Array, dog_counts: pa.Array) -> pa.Array:
    def decode(batch: pa.Array, dog_count: int) -> pa.Array:
        return dosage_array(
            _CODE_TO_DOSAGE.take(
                unpack_2bit_codes(to_byte_matrix(batch, 0))[:, :dog_count]
            )
        )

    return decode_by_dog_count(decode, records, dog_counts)
