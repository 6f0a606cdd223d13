"""Training datasets: CSV files named ``Dataset_<label column>.csv`` with one column per SNP."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    sort_array,
    when,
)

from coatcast.functions.calls import dosages_to_csv
from coatcast.functions.columns import (
    split_csv_line,
    quote_csv_field,
    collect_sorted,
    label_column,
    extract_from_file_name,
    extract_trait_name,
)
from coatcast.operators.checkpoints import cut
from coatcast.operators.frames import compute_once
from coatcast.operators.partitioning import skew_aware_join
from coatcast.settings import LABEL_PREFIX, LABEL_SUFFIX
from coatcast.sources.runs import Run
from coatcast.sources.tables import DATASET_FOLDER

# Accepted string values for a label or dosage. Any other value is parsed as null.
_DOSAGE_MAP = "map('0', 0Y, '0.0', 0Y, '1', 1Y, '1.0', 1Y, '2', 2Y, '2.0', 2Y)"


def label_name() -> Column:
    """Extract the label column name from ``file_path``, or null if the file name does not match."""
    return extract_from_file_name(r"Dataset_(.+)\.csv")


class DatasetFiles:
    """Parser for dataset files in a DataFrame of raw lines. Headers are read once; lines are parsed on executors."""

    def __init__(self, lines: DataFrame, ignore: Sequence[str] = ()):
        self._lines, self._ignore = lines, list(ignore)
        headers = compute_once(
            lines.filter("line_no = 1"),
            label_name=label_name(),
            header=split_csv_line(col("line")),
        ).withColumn("trait", extract_trait_name("label_name"))
        layouts = headers.selectExpr(
            "file_path",
            "trait",
            "header",
            "int(array_position(header, 'dog_id')) - 1 AS id_at",
            "int(array_position(header, label_name)) - 1 AS label_at",
            "array_except(header, array('dog_id', label_name)) AS own_features",
        )
        self._layouts = cut(
            layouts.filter("id_at >= 0 AND label_at >= 0").filter(
                ~col("trait").isin(self._ignore)
            )
        )

    def feature_names(self) -> DataFrame:
        """Return each ``feature`` across a trait's files, with its zero-based ``position`` in the feature array."""
        return self._sorted_features().selectExpr(
            "trait", "posexplode(names) AS (position, feature)"
        )

    def parse(self) -> DataFrame:
        """Parse each line into ``trait``, ``dog_id``, ``label`` and ``features``, with a ``reason`` if it is invalid.

        Headers of accepted files are dropped. Those of rejected files are kept so the files appear in the output.
        """
        layouts = skew_aware_join(
            self._layouts, self._sorted_features(), ["trait"], "file_path", "left"
        ).selectExpr(
            "file_path",
            "trait",
            "id_at",
            "label_at",
            "size(header) AS width",
            "size(own_features) AS n_features",
            "transform(ifnull(names, array()), name -> int(array_position(header, name)) - 1) AS picks",
        )
        lines_with_layout = skew_aware_join(
            self._lines, layouts, ["file_path"], "line_id", "left"
        )
        split_lines = compute_once(
            lines_with_layout.filter("line_no > 1 OR trait IS NULL"),
            fields=split_csv_line(col("line")),
        )
        reason = (
            when(col("trait").isNull(), self._file_fault())
            .when(expr("size(fields) != width"), "field_count")
            .when(expr("get(fields, id_at) = ''"), "no_dog_id")
        )
        return split_lines.select(
            *self._lines.columns,
            "trait",
            expr("get(fields, id_at) AS dog_id"),
            expr(f"int(nullif({_DOSAGE_MAP}[get(fields, label_at)], 2Y)) AS label"),
            expr(
                f"transform(picks, pick -> {_DOSAGE_MAP}[get(fields, pick)]) AS features"
            ),
            reason.alias("reason"),
        )

    def examples(self) -> DataFrame:
        """Return the valid, labelled rows, using ``line_id`` as ``example_id``."""
        labelled = self.parse().filter("reason IS NULL AND label IS NOT NULL")
        return labelled.selectExpr(
            "line_id AS example_id", "trait", "dog_id", "label", "features"
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that are skipped entirely, each with its rejection ``reason``."""
        files = (
            self._lines.select("file_path")
            .distinct()
            .join(self._layouts, "file_path", "left")
        )
        return files.filter("trait IS NULL").select(
            "file_path", self._file_fault().alias("reason")
        )

    def audit(self) -> DataFrame:
        """Report whether each file is usable for training, along with its line and feature counts."""
        counts = (
            self.parse()
            .groupBy("file_path")
            .agg(
                expr("count_if(line_no > 1) AS n_lines"),
                expr("count(reason) AS n_unsound"),
                expr("count_if(reason IS NULL AND label = 0) AS n_controls"),
                expr("count_if(reason IS NULL AND label = 1) AS n_cases"),
            )
        )
        feature_counts = self._layouts.selectExpr(
            "file_path", "bigint(size(own_features)) AS n_features"
        )
        is_accepted = col("n_features").isNotNull()
        status = when(
            is_accepted, expr("if(n_controls > 0 AND n_cases > 0, 'ok', 'one_label')")
        )
        return (
            counts.join(feature_counts, "file_path", "full")
            .fillna(0, counts.columns[1:])
            .select(
                "file_path",
                status.otherwise(self._file_fault()).alias("status"),
                "n_lines",
                "n_features",
                when(is_accepted, col("n_unsound")).alias("n_unsound"),
                when(is_accepted, expr("n_controls + n_cases")).alias("n_examples"),
            )
        )

    def _sorted_features(self) -> DataFrame:
        features = self._layouts.selectExpr("trait", "explode(own_features) AS feature")
        return features.groupBy("trait").agg(
            sort_array(collect_set("feature")).alias("names")
        )

    def _file_fault(self) -> Column:
        return (
            when(label_name().isNull(), "other_name")
            .when(extract_trait_name(label_name()).isin(self._ignore), "ignored")
            .otherwise("column_missing")
        )


def write_dataset_files(
    run: Run, rows: DataFrame, variants: DataFrame, traits: Sequence[str], parts: int
) -> None:
    """Write each trait's ``dog_id``, ``label`` and ``features`` as CSV, in ``parts`` files with a header each.

    Column names come from the trait's ``variants``, ordered by ``variant_no``. Lines are built as strings,
    because one DataFrame column per SNP would hit scaling limits long before the files do.
    """
    label = concat(lit(LABEL_PREFIX), "trait", lit(LABEL_SUFFIX))
    snp_ids = collect_sorted(quote_csv_field(col("snp_id")), "variant_no")
    headers = variants.groupBy("trait").agg(
        concat_ws(",", lit("dog_id"), quote_csv_field(label), snp_ids).alias("line")
    )
    fields = (
        quote_csv_field(col("dog_id")),
        expr("',' || ifnull(string(label), '')"),
        dosages_to_csv("features"),
    )
    lines = rows.select(
        "trait",
        concat(*fields).alias("line"),
        expr(f"int(pmod(xxhash64(dog_id), {parts})) AS part"),
        "dog_id",
    ).union(
        headers.selectExpr(
            "trait", "line", f"explode(sequence(0, {parts - 1}))", "NULL"
        )
    )
    sorted_lines = (
        lines.repartition("trait", "part")
        .sortWithinPartitions("trait", "part", "dog_id")
        .drop("dog_id")
    )
    file_names = {trait: f"Dataset_{label_column(trait)}.csv" for trait in traits}
    run.split_by_trait(
        DATASET_FOLDER,
        sorted_lines,
        file_names,
        lambda writer, path: writer.text(path),
        ["part"],
    )
