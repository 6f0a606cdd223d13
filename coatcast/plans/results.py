"""Jobs and reports for existing association result files."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from coatcast.functions.columns import floor_div, parse_p_value
from coatcast.operators.checkpoints import cut
from coatcast.operators.frames import cross_join_params, build_param_grid, union_all
from coatcast.operators.hits import with_match_count
from coatcast.session import run_concurrently, output_folder
from coatcast.settings import COLOURS, P_THRESHOLD, SWEEP_THRESHOLDS
from coatcast.sources.merged_table import MergedTable, split_into_monthly_loads
from coatcast.sources.results import (
    filter_colour_results,
    colours_without_results,
    validate_result_lines,
    parse_results,
    trait_from_result_path,
    get_study_hits,
)
from coatcast.sources.runs import Run
from coatcast.sources.snp_lists import write_snp_lists
from coatcast.sources.tables import read_table, read_tables

_CURRENT_RESULT_SCHEMA = (
    "trait string, snp_id string, p double, file_path string, written_at timestamp"
)

# Distinct counts use HyperLogLog (HLL) sketches with 2^14 buckets, giving a standard error under 1%.
_SKETCH_BITS = 14


def result_text_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import tab-separated result files with varying columns and column order into ``assoc_results``.

    Rejected lines, and all lines of rejected files, are written to ``quarantine`` with the reason. The
    output folder can be used as the source for any job that reads association results.
    """
    lines = read_table(spark, source, "result_lines")
    validated = validate_result_lines(lines)
    columns = (
        "line_id",
        "file_path",
        "chrom",
        "pos",
        "snp_id",
        "obs_ct",
        "odds_ratio",
        "p_text",
        "written_at",
    )
    with Run.start(spark, output) as run:
        _, n_rejected = run_concurrently(
            spark,
            partial(
                run.write_table,
                "assoc_results",
                validated.filter("reason IS NULL").select(*columns),
            ),
            partial(
                run.write_table,
                "quarantine",
                validated.filter("reason IS NOT NULL").select(*lines.columns, "reason"),
            ),
        )
        run.report("quarantined_lines", n_rejected)
    return run.read_table("assoc_results")


def result_file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each file: trait (null for non-result files), counts, minimum p-value and last write time."""
    return (
        read_table(spark, source, "assoc_results")
        .withColumn("p", parse_p_value(col("p_text")))
        .groupBy("file_path")
        .agg(
            trait_from_result_path().alias("trait"),
            count("*").alias("n_rows"),
            count("p").alias("n_valid_p"),
            count_distinct("snp_id").alias("n_ids"),
            F.min("p").alias("min_p"),
            F.max("written_at").alias("last_written"),
        )
    )


def significant_snp_lists(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    colours: Sequence[str] = COLOURS,
    threshold: float = P_THRESHOLD,
) -> DataFrame:
    """Write a list of significant SNPs per colour from existing result files, without rerunning the tests.

    Reports the list sizes and the colours that have no result file.
    """
    results = read_table(spark, source, "assoc_results")
    hits, missing_colours = run_concurrently(
        spark,
        partial(cut, get_study_hits(results, threshold, colours)),
        partial(colours_without_results, results, colours),
    )
    with Run.start(spark, output) as run:
        run.report("significant_snps", write_snp_lists(run, hits, colours))
        run.report("colours_without_results", missing_colours)
    return hits


def hit_counts_by_threshold(
    spark: SparkSession, source: str, *, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the SNP ids and variants each p-value threshold would select per colour, without training a model."""
    results, variants = read_tables(spark, source, "assoc_results", "variants")
    hits = with_match_count(get_study_hits(results, max(thresholds)), variants)
    hits_by_threshold = cross_join_params(hits, threshold=thresholds).filter(
        "p < threshold"
    )
    return (
        union_all(
            [
                hits_by_threshold,
                build_param_grid(spark, trait=COLOURS, threshold=thresholds),
            ]
        )
        .groupBy("trait", "threshold")
        .agg(
            expr("count(snp_id) AS n_ids"),
            expr("ifnull(sum(matches), 0) AS n_variants"),
            expr("count_if(matches = 0) AS n_unmatched"),
        )
    )


def shared_hits(
    spark: SparkSession, source: str, *, threshold: float = P_THRESHOLD
) -> DataFrame:
    """Compute the overlap and Jaccard similarity of significant SNPs for each pair of colours.

    SNP ids are pre-aggregated by the set of colours they are significant for, giving at most 255 groups.
    """
    trait_set_counts = (
        filter_colour_results(
            read_table(spark, source, "assoc_results").filter("snp_id IS NOT NULL"),
            threshold,
        )
        .groupBy("snp_id")
        .agg(sort_array(collect_set("trait")).alias("traits"))
        .groupBy("traits")
        .count()
    )
    params = {"pair": [list(pair) for pair in combinations(sorted(COLOURS), 2)]}
    pair_counts = union_all(
        [
            cross_join_params(trait_set_counts, **params),
            build_param_grid(spark, **params),
        ]
    ).selectExpr(
        "pair[0] AS trait_a",
        "pair[1] AS trait_b",
        "if(array_contains(traits, trait_a), count, 0) AS in_a",
        "if(array_contains(traits, trait_b), count, 0) AS in_b",
    )
    overlaps = pair_counts.groupBy("trait_a", "trait_b").agg(
        F.sum("in_a").alias("n_a"),
        F.sum("in_b").alias("n_b"),
        F.sum(least("in_a", "in_b")).alias("n_shared"),
    )
    return overlaps.selectExpr(
        "*", "try_divide(n_shared, n_a + n_b - n_shared) AS jaccard"
    )


def association_peaks(
    spark: SparkSession,
    source: str,
    *,
    bin_bases: int = 1_000_000,
    threshold: float = P_THRESHOLD,
) -> DataFrame:
    """Return the most significant SNP and the hit count per colour and genomic bin, for a Manhattan plot."""
    bin_keys = ["trait", "chrom", "start_pos"]
    return (
        filter_colour_results(
            read_table(spark, source, "assoc_results").filter("snp_id IS NOT NULL")
        )
        .withColumn("start_pos", floor_div("pos", bin_bases) * bin_bases)
        .groupBy(*bin_keys, "snp_id")
        .agg(F.min("p").alias("p"))
        .groupBy(*bin_keys)
        .agg(
            count("*").alias("n_ids"),
            count_if(col("p") < threshold).alias("n_significant"),
            expr("min(struct(p AS min_p, snp_id AS best_snp_id)) AS best"),
        )
        .select(*bin_keys, "n_ids", "n_significant", "best.*")
    )


def approx_p_quantiles(
    spark: SparkSession,
    source: str,
    *,
    expected: Sequence[float] = (0.001, 0.01, 0.05, 0.1, 0.25, 0.5),
) -> DataFrame:
    """Compare each colour's p-value quantiles with a uniform distribution; much smaller values indicate inflation."""
    return (
        filter_colour_results(read_table(spark, source, "assoc_results"))
        .groupBy("trait")
        .agg(
            count("*").alias("n"),
            percentile_approx("p", list(expected), 10_000).alias("observed_p"),
        )
        .select(
            "trait",
            "n",
            inline(arrays_zip(lit(list(expected)).alias("expected_p"), "observed_p")),
        )
        .select("trait", "expected_p", "n", "observed_p")
    )


def approx_distinct_hits(
    spark: SparkSession, source: str, *, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Estimate the number of distinct SNPs each threshold selects, per colour and across colours (``all``).

    Each row is added only to the HLL sketch of the strictest threshold it passes; looser thresholds merge sketches.
    """
    hits = filter_colour_results(
        read_table(spark, source, "assoc_results").filter("snp_id IS NOT NULL"),
        max(thresholds),
    )
    strictest_threshold = coalesce(
        *(when(col("p") < threshold, threshold) for threshold in sorted(thresholds))
    )
    sketches = hits.groupBy("trait", strictest_threshold.alias("tightest")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("snp_id"), _SKETCH_BITS).alias("sketch"),
    )
    sketches_by_threshold = cross_join_params(sketches, threshold=thresholds).filter(
        "tightest <= threshold"
    )
    rollup_sketches = sketches_by_threshold.withColumn(
        "trait", explode(array("trait", lit("all")))
    )
    return (
        union_all(
            [
                rollup_sketches,
                build_param_grid(spark, threshold=thresholds, trait=[*COLOURS, "all"]),
            ]
        )
        .groupBy("threshold", "trait")
        .agg(
            expr("ifnull(sum(n_rows), 0) AS n_rows"),
            expr("ifnull(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS approx_ids"),
        )
    )


def assoc_results_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest result per trait and SNP, so that stale files never overwrite newer results.

    Merges one load per month of ``written_at`` and skips loads already in ``output``. Each load
    records its non-result files in ``other_files``, alongside the table.
    """
    table = MergedTable(
        spark, output_folder(spark, output), _CURRENT_RESULT_SCHEMA, _get_latest_results
    )
    for month, digest, load_df in split_into_monthly_loads(
        read_table(spark, source, "assoc_results"), "written_at"
    ):
        results = parse_results(load_df.filter("snp_id IS NOT NULL")).filter(
            "trait IS NOT NULL"
        )
        other_files = (
            load_df.select("file_path")
            .distinct()
            .filter(trait_from_result_path().isNull())
        )
        table.merge(
            month, digest, results, {"other_files": other_files}, replace_beside=True
        )
    return table.read()


def _get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result per trait and SNP, breaking ties by smallest valid p-value, then by file path."""
    latest_expr = "min(struct(-unix_micros(written_at) AS age, p IS NULL AS invalid, p, file_path, written_at))"
    latest = results.groupBy("trait", "snp_id").agg(expr(latest_expr).alias("chosen"))
    return latest.select(
        "trait", "snp_id", "chosen.p", "chosen.file_path", "chosen.written_at"
    )
