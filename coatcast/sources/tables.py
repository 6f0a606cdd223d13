"""Schemas, path resolution and readers for the study's tables.

A *source* is a folder with one ``<table>.parquet`` per table, or the output folder of an upstream
job. A *genotype set* is a source with ``variants`` and ``dogs``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from coatcast.operators.ranking import with_rank
from coatcast.session import apply_defaults, run_concurrently
from coatcast.sources import bed, pgen, text_files
from coatcast.sources.files import Files
from coatcast.sources.runs import get_latest_files, latest_run

_LINES_SCHEMA = "line_id bigint, file_path string, line_no bigint, line string"

SCHEMAS = {
    "dogs": "iid string, slot bigint, fid string, father string, mother string, sex int, height_cm double",
    "variants": "variant_no bigint, chrom string, pos bigint, snp string, ref_allele string, "
    "alt_allele string, dosages array<tinyint>",
    "phenotypes": "iid string",
    "filesets": "fileset_id bigint, stem string, bed binary, bim string, fam string, delivered_at timestamp",
    "assoc_results": "file_path string, chrom string, pos bigint, snp_id string, obs_ct int, "
    "odds_ratio double, p_text string, written_at timestamp",
    "snp_list_lines": _LINES_SCHEMA,
    "dataset_lines": _LINES_SCHEMA,
    "result_lines": f"{_LINES_SCHEMA}, written_at timestamp",
    "pgen_sets": "set_id bigint, stem string, pgen binary, pvar string, psam string",
    "panel_markers": "marker_id bigint, chrom string, pos bigint, ref_allele string, alt_allele string",
    "lab_calls": "call_id bigint, dog_id bigint, marker_id bigint, dosage int, chip_id bigint, "
    "called_at timestamp, received_at timestamp",
    "coat_answers": "answer_id bigint, dog_id bigint, question string, answer int, "
    "answered_at timestamp, received_at timestamp",
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": ("float", *_INTEGER_TYPES),
    "timestamp": ("timestamp_ntz",),
    "array<tinyint>": tuple(f"array<{dtype}>" for dtype in _INTEGER_TYPES),
}

# Job output subfolders for result files, SNP lists and datasets.
RESULT_FOLDER = "results"
LIST_FOLDER = "snp_lists"
DATASET_FOLDER = "datasets"

# The streaming output table of variants partitioned by QC verdict, and the verdict of those that pass.
SCREENED, PASSED = "screened", "passed"

# Tables that can also be read from raw files: table name -> (reader, job output subfolder).
_FILE_READERS = {
    "phenotypes": (text_files.read_phenotype_sheet, None),
    "filesets": (bed.read_fileset_files, None),
    "assoc_results": (text_files.read_result_files, RESULT_FOLDER),
    "result_lines": (text_files.read_lines, RESULT_FOLDER),
    "snp_list_lines": (text_files.read_lines, LIST_FOLDER),
    "dataset_lines": (text_files.read_lines, DATASET_FOLDER),
}

# Binary genotype sets are identified by the path of their main file.
_BINARY_READERS = {
    ("variants", "bed"): bed.read_variants,
    ("dogs", "bed"): bed.read_dogs,
    ("variants", "pgen"): pgen.read_variants,
    ("dogs", "pgen"): pgen.read_dogs,
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from ``source`` and validate it against its schema.

    If there is no such Parquet table, fall back to reading the source as raw text or binary files.
    """
    apply_defaults(spark)
    if read_binary := _BINARY_READERS.get((name, source.rpartition(".")[2])):
        return conform_to_schema(read_binary(spark, source), name)
    if path := _parquet_path(spark, source, name):
        return conform_to_schema(spark.read.parquet(path), name)
    if (
        name in ("variants", "dogs")
        and (derived := _read_job_genotypes(spark, source, name)) is not None
    ):
        return conform_to_schema(derived, name)
    if name not in _FILE_READERS or any(
        entry.endswith(".parquet") for entry in Files(spark).names_in(source)
    ):
        raise FileNotFoundError(f"{source} has no table {name}.parquet.")
    read_files, folder = _FILE_READERS[name]
    is_job_output = folder and latest_run(spark, source)
    paths = (
        list(get_latest_files(spark, source, folder).values())
        if is_job_output
        else [source]
    )
    return conform_to_schema(read_files(spark, paths), name)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(read_table, spark, source, name) for name in names)
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream with the declared schema."""
    apply_defaults(spark)
    path = f"{source}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream source needs a directory or a glob, so a single file is passed as a glob matching only that file.
    return reader.parquet(
        path if Files(spark).is_folder(path) else f"{path[:-1]}[{path[-1]}]"
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns, raising a ValueError that lists any missing or incompatible ones.

    Compatible numeric types are cast, and timestamps without a time zone are treated as UTC.
    ``phenotypes`` and ``dogs`` keep their extra columns, which may be traits.
    """
    expected_types = dict(field.split(" ") for field in SCHEMAS[name].split(", "))
    actual_types = dict(df.dtypes)
    if name == "variants" and actual_types.get("dosages") == "binary":
        expected_types["dosages"] = "binary"
    mismatches = [
        f"{column} is {actual_types.get(column, 'absent')} instead of {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} does not fit its schema: {'; '.join(mismatches)}."
        )
    for column, dtype in expected_types.items():
        if actual_types[column] != dtype:
            value_expr = f"string({column}) || 'Z'" if dtype == "timestamp" else column
            df = df.withColumn(column, expr(value_expr).cast(dtype))
    return df if name in ("phenotypes", "dogs") else df.select(*expected_types)


def table_version(spark: SparkSession, source: str, name: str) -> tuple:
    """Fingerprint a table's file paths, sizes and modification times for change detection."""
    stem, _, extension = source.rpartition(".")
    path = (
        f"{stem}.*"
        if (name, extension) in _BINARY_READERS
        else _parquet_path(spark, source, name)
    )
    listing = spark.read.load(
        path or source.partition("#")[0], "binaryFile", recursiveFileLookup=True
    )
    return tuple(
        listing.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or the folder of part files that Spark writes in its place."""
    fs = Files(spark)
    if not fs.is_folder(path):
        return fs.exists(path)
    return {name[:5] for name in fs.names_in(path) if name[0] not in "._"} == {"part-"}


def _read_job_genotypes(
    spark: SparkSession, source: str, name: str
) -> DataFrame | None:
    """Read ``variants`` or ``dogs`` from an output that stores them in a job-specific layout.

    Imported sets form one genotype set if they all list the same dogs; ``<output>#<id>`` selects one of them.
    """
    if name == "variants" and (path := _parquet_path(spark, source, SCREENED)):
        return spark.read.parquet(path).filter(col("verdict") == PASSED)
    folder, _, selected_id = source.partition("#")
    if (run := latest_run(spark, folder)) is None or "fileset_dogs" not in run.manifest[
        "tables"
    ]:
        return None
    genotypes, dogs = run.read_table("genotypes"), run.read_table("fileset_dogs")
    set_id_col = dogs.columns[0]
    if selected_id:
        genotypes, dogs = (
            df.filter(col(set_id_col) == int(selected_id)) for df in (genotypes, dogs)
        )
    if name == "dogs":
        return bed.require_matching_dogs(
            dogs, set_id_col, f"{folder}, of which {folder}#<{set_id_col}> is one,"
        )
    ranked = with_rank(
        genotypes.withColumn("whole", lit(1)), ["whole"], [set_id_col, "line_no"]
    )
    return ranked.withColumnRenamed("place", "variant_no")


def _parquet_path(spark: SparkSession, source: str, name: str) -> str | None:
    fs, file_name = Files(spark), f"{name}.parquet"
    if fs.exists(f"{source}/{file_name}"):
        return f"{source}/{file_name}"
    run = latest_run(spark, source)
    return run / file_name if run and name in run.manifest["tables"] else None
