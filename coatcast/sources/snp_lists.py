"""Read and write SNP lists: ``SNP_<label column>.txt`` files whose header locates the ID and p-value columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    substr,
    substring_index,
    when,
)

from coatcast.functions.columns import (
    blank_separated_fields,
    label_column,
    extract_from_file_name,
    extract_trait_name,
    parse_p_value,
)
from coatcast.operators.frames import compute_once, cross_join_params
from coatcast.operators.hits import named_variants
from coatcast.operators.partitioning import skew_aware_join
from coatcast.settings import COLOURS
from coatcast.sources.runs import Run
from coatcast.sources.tables import LIST_FOLDER, is_single_file, read_table


def trait_from_list_path() -> Column:
    """Extract the trait from the file name in ``file_path``; null if it is not named like a SNP list."""
    return extract_trait_name(extract_from_file_name(r"SNP_(.+)\.txt"))


def read_lists(
    spark: SparkSession, source: str, prefix: str = "", colours: Sequence[str] = ()
) -> DataFrame:
    """Read the lines of a source's SNP lists, optionally only from files with ``prefix`` before ``SNP_``.

    If ``colours`` is given, the source may be a single list with any file name. Unless that name matches
    one of the colours, the list is replicated for each, and a missing ID column raises ValueError.
    """
    lines = read_table(spark, source, "snp_list_lines")
    file_name = substring_index("file_path", "/", -1)
    if prefix:
        unprefixed_path = concat_ws(
            "/", "file_path", substr(file_name, lit(len(prefix) + 1))
        )
        return lines.filter(file_name.startswith(prefix)).withColumn(
            "file_path", unprefixed_path
        )
    if (
        colours
        and is_single_file(spark, source)
        and list_files(lines).filter(col("trait").isin(*colours)).isEmpty()
    ):
        if infer_list_layouts(lines).filter("id_at > 0").isEmpty():
            raise ValueError(
                f"The SNP list {source} has neither a variant_id nor a SNP_ID column."
            )
        replicated = cross_join_params(
            lines, name=[f"SNP_{label_column(colour)}.txt" for colour in colours]
        )
        return replicated.withColumn(
            "file_path", concat_ws("/", "file_path", "name")
        ).drop("name")
    return lines


def infer_list_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column count (``width``) and 1-based ID and p-value column positions (0 if absent)."""
    headers = lines.filter("line_no = 1").select(
        "file_path", blank_separated_fields("line").alias("header")
    )
    return headers.selectExpr(
        "file_path",
        "size(header) AS width",
        "int(ifnull(nullif(array_position(header, 'variant_id'), 0), array_position(header, 'SNP_ID'))) AS id_at",
        "int(array_position(header, 'P_value')) AS p_at",
    )


def list_files(lines: DataFrame) -> DataFrame:
    """Return the layout (see :func:`infer_list_layouts`) and ``trait`` of each valid SNP list file."""
    return (
        infer_list_layouts(lines)
        .withColumn("trait", trait_from_list_path())
        .filter("trait IS NOT NULL AND id_at > 0")
    )


def ids_by_file(lines: DataFrame) -> DataFrame:
    """Return the distinct SNP IDs per ``file_path`` for all files with an ID column, regardless of file name."""
    joined = skew_aware_join(
        lines.filter("line_no > 1"),
        infer_list_layouts(lines).filter("id_at > 0"),
        ["file_path"],
        "line_id",
    )
    entries = compute_once(joined, fields=blank_separated_fields("line")).filter(
        "size(fields) = width"
    )
    return entries.selectExpr(
        "file_path", "get(fields, id_at - 1) AS snp_id"
    ).distinct()


def parse_lists(lines: DataFrame) -> DataFrame:
    """Parse each line into ``trait``, ``snp_id`` and ``p``, with a rejection ``reason`` if it is invalid.

    Headers of valid lists are dropped. Those of rejected files are kept so that the files appear in the output.
    """
    joined = skew_aware_join(lines, list_files(lines), ["file_path"], "line_id", "left")
    split_lines = compute_once(
        joined.filter("line_no > 1 OR trait IS NULL"),
        fields=blank_separated_fields("line"),
    )
    reason = when(
        col("trait").isNull(),
        when(trait_from_list_path().isNull(), "other_name").otherwise("no_id_column"),
    ).when(expr("size(fields) != width"), "field_count")
    return split_lines.select(
        *lines.columns,
        "trait",
        expr("get(fields, id_at - 1) AS snp_id"),
        parse_p_value(expr("get(fields, p_at - 1)")).alias("p"),
        reason.alias("reason"),
    )


def parse_valid_entries(lines: DataFrame) -> DataFrame:
    """Return the ``trait``, ``snp_id`` and ``p`` of every valid line."""
    return parse_lists(lines).filter("reason IS NULL").select("trait", "snp_id", "p")


def listed_ids(lines: DataFrame, traits: Sequence[str] = COLOURS) -> DataFrame:
    """Return the distinct SNP IDs listed for each of the given traits."""
    return (
        parse_valid_entries(lines)
        .filter(col("trait").isin(*traits))
        .select("trait", "snp_id")
        .distinct()
    )


def listed_variants(
    variants: DataFrame, lines: DataFrame, traits: Sequence[str] = COLOURS
) -> DataFrame:
    """Return each trait's listed variants with their dosages, matched on canonical ID."""
    return named_variants(variants, listed_ids(lines, traits))


def write_snp_lists(
    run: Run,
    snps: DataFrame,
    traits: Sequence[str],
    columns: Mapping[str, str] | None = None,
    prefix: str = "",
) -> dict[str, int]:
    """Write one SNP list per trait, even if it is empty, and return the row counts.

    File names use each trait's label column from ``columns``, which defaults to the coat colour label columns.
    """
    entries = snps.selectExpr("trait", "snp_id AS SNP_ID", "p AS P_value")
    columns = columns or {trait: label_column(trait) for trait in traits}
    return run.write_per_trait(
        LIST_FOLDER,
        entries,
        {trait: f"{prefix}SNP_{columns[trait]}.txt" for trait in traits},
    )
