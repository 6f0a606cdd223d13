"""Read text files into job input tables: numbered lines, association results and phenotypes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    when,
)

from coatcast.functions.columns import parse_bounded_double, parse_bigint
from coatcast.operators.frames import compute_once
from coatcast.operators.partitioning import skew_aware_join
from coatcast.operators.ranking import with_rank

ID_HEADER = "#IID"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of all files under ``paths``, adding ``line_id``, ``file_path``, ``line_no`` and ``written_at``.

    Large files are read in splits. Spark writes its output as a folder of part files, each with a header;
    each part is treated as a separate file named after that folder.
    """
    text = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    lines = text.select(
        regexp_replace(
            path, r"(/[^/]+)((?:/part=\d+)?/part-\d{5}[^/]*)\z", "$2$1"
        ).alias("file_path"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
        lit(1).alias("whole"),
    )
    numbered = with_rank(lines, ["whole"], ["file_path", "split_start", "read_order"])
    file_offsets = numbered.groupBy("file_path").agg(
        F.min("place").alias("first_place")
    )
    return skew_aware_join(numbered, file_offsets, ["file_path"], "place").selectExpr(
        "place AS line_id",
        "file_path",
        "place - first_place + 1 AS line_no",
        "line",
        "written_at",
    )


def field_by_header(*names: str) -> Column:
    """Return the element of ``fields`` for the first of ``names`` that is present in ``header``."""
    positions_sql = ", ".join(
        f"nullif(array_position(header, '{name}'), 0)" for name in names
    )
    return expr(f"try_element_at(fields, int(coalesce({positions_sql})))")


def split_tab_fields(header: bool = False) -> Column:
    """Split ``line`` on tabs, stripping a trailing carriage return and, if ``header`` is set, a leading #."""
    return F.split(regexp_replace("line", r"\A#|\r\z" if header else r"\r\z", ""), "\t")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated association results into the ``assoc_results`` columns and a rejection ``reason``.

    Column positions come from each file's header, and missing columns are null. Header rows are kept.
    """
    header_names = {
        "chrom": "CHROM",
        "pos": "POS",
        "id": "ID",
        "obs_ct": "OBS_CT",
        "odds": "OR",
        "p": "P",
    }
    positions = [
        expr(f"int(array_position(header, '{name}')) - 1 AS {key}_at")
        for key, name in header_names.items()
    ]
    headers = lines.filter("line_no = 1").select(
        "file_path", split_tab_fields(header=True).alias("header")
    )
    layouts = headers.select("file_path", size("header").alias("width"), *positions)
    split = compute_once(
        skew_aware_join(lines, layouts, ["file_path"], "line_id", "left"),
        fields=split_tab_fields(),
    )
    fields = {key: get("fields", col(f"{key}_at")) for key in header_names}
    reason = (
        when(col("width").isNull(), "no_header")
        .when(expr("least(id_at, p_at) < 0"), "no_id_or_p_column")
        .when(expr("size(fields) != width"), "field_count")
    )
    return split.select(
        *lines.columns,
        fields["chrom"].alias("chrom"),
        parse_bigint(fields["pos"], 18).alias("pos"),
        when(~fields["id"].isin("", "."), fields["id"]).alias("snp_id"),
        parse_bigint(fields["obs_ct"], 9).cast("int").alias("obs_ct"),
        parse_bounded_double(fields["odds"]).alias("odds_ratio"),
        fields["p"].alias("p_text"),
        reason.alias("reason"),
    )


def read_result_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read association result files as ``assoc_results``, dropping headers and rows with the wrong field count."""
    return parse_result_lines(read_lines(spark, paths)).filter(
        "line_no > 1 AND NOT reason <=> 'field_count'"
    )


def read_phenotype_sheet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read a tab-separated sheet as ``phenotypes``, with string IDs and every other column as a trait.

    Non-numeric trait values, such as NA, become null. All files must have the same header.
    """
    # Override nullValue so that no text is parsed as null: a dog's ID may be NA or empty.
    sheet = spark.read.csv(
        list(paths),
        sep="\t",
        header=True,
        escape='"',
        multiLine=True,
        nullValue="\0",
        enforceSchema=False,
    )
    if sheet.columns[:1] != [ID_HEADER]:
        raise ValueError(
            f"A phenotype sheet must begin with the column {ID_HEADER}, not {sheet.columns[:1]}."
        )
    trait_cols = [
        col(f"`{name}`").try_cast("double").alias(name) for name in sheet.columns[1:]
    ]
    return sheet.select(col(f"`{ID_HEADER}`").alias("iid"), *trait_cols)
