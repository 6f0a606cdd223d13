"""Association result files, named ``GWAS_<label column>.*.glm.*``, and the SNP lists derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, nvl2

from coatcast.functions.columns import label_column, extract_trait_name, parse_p_value
from coatcast.operators.frames import compute_once
from coatcast.operators.hits import get_min_p_per_snp
from coatcast.settings import COLOURS
from coatcast.sources.runs import Run
from coatcast.sources.tables import RESULT_FOLDER
from coatcast.sources.text_files import parse_result_lines

# Maps each source column to its header name in the output result file.
_RESULT_HEADER = {
    "chrom": "#CHROM",
    "pos": "POS",
    "snp_id": "ID",
    "fit": "FIT",
    "obs_ct": "OBS_CT",
    "odds_ratio": "OR",
    "se": "LOG(OR)_SE",
    "p": "P",
}


def trait_from_result_path() -> Column:
    """Extract the trait from a result file's ``file_path``, or null if the file name does not match."""
    # This runs on every row, and plain string functions are several times faster than a regex.
    file_name = "substring_index(file_path, '/', -1)"
    stem = f"substring_index({file_name}, '.', 1)"
    is_result_file = f"startswith({file_name}, 'GWAS_') AND contains(substring({file_name}, length({stem}) + 2), '.glm.')"
    return extract_trait_name(
        expr(
            f"if({is_result_file}, nullif(substring({stem}, length('GWAS_') + 1), ''), NULL)"
        )
    )


def validate_result_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into the ``assoc_results`` columns, with a ``reason`` if the line or its file is rejected.

    Headers of valid files are dropped. Those of rejected files are kept so the files appear in the output.
    """
    validated = parse_result_lines(lines).withColumn(
        "reason", nvl2(trait_from_result_path(), "reason", lit("other_name"))
    )
    return validated.filter("line_no > 1 OR reason IS NOT NULL")


def parse_results(results: DataFrame) -> DataFrame:
    """Add the ``trait`` and ``p`` columns. ``p`` is null unless ``p_text`` is a valid p-value."""
    return compute_once(
        results, trait=trait_from_result_path(), p=parse_p_value(col("p_text"))
    )


def filter_colour_results(
    results: DataFrame,
    p_threshold: float | None = None,
    colours: Sequence[str] = COLOURS,
) -> DataFrame:
    """Return the results for ``colours`` that have a valid p-value, strictly below ``p_threshold`` if given."""
    if p_threshold is not None:
        # Apply the cheap filter first to avoid parsing most rows.
        results = results.filter(col("p_text").try_cast("double") < p_threshold)
    return parse_results(results).filter(
        col("trait").isin(*colours) & col("p").isNotNull()
    )


def get_study_hits(
    results: DataFrame, p_threshold: float, colours: Sequence[str] = COLOURS
) -> DataFrame:
    """Return, per colour, the SNP ids whose minimum valid ``p`` across all files is strictly below ``p_threshold``."""
    return get_min_p_per_snp(
        filter_colour_results(
            results.filter("snp_id IS NOT NULL"), p_threshold, colours
        )
    )


def colours_without_results(
    results: DataFrame, colours: Sequence[str] = COLOURS
) -> list[str]:
    """Return the colours that have no result file, based on file names."""
    traits = (
        results.select("file_path")
        .distinct()
        .select(trait_from_result_path().alias("trait"))
    )
    found_colours = (
        traits.filter(col("trait").isin(*colours)).agg(collect_set("trait")).first()[0]
    )
    return [colour for colour in colours if colour not in found_colours]


def write_result_files(
    run: Run,
    tests: DataFrame,
    binary: Sequence[str],
    measured: Sequence[str] = (),
    columns: Mapping[str, str] | None = None,
) -> None:
    """Write each trait's association tests as a tab-separated result file, with NA for missing results.

    Files are named after the traits' ``columns``, which default to the coat colour label columns.
    """
    header = _RESULT_HEADER | ({"se": "SE", "beta": "BETA"} if measured else {})
    rows = tests.select(
        "trait", *(col(column).alias(name) for column, name in header.items())
    )
    suffixes = dict.fromkeys(binary, "logistic.hybrid") | dict.fromkeys(
        measured, "linear"
    )
    columns = columns or {trait: label_column(trait) for trait in suffixes}
    file_names = {
        trait: f"GWAS_{columns[trait]}.{columns[trait]}.glm.{suffix}"
        for trait, suffix in suffixes.items()
    }
    run.write_per_trait(RESULT_FOLDER, rows, file_names)
