"""Jobs and reports for SNP lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array, when

from coatcast.functions.columns import canonical_variant_id
from coatcast.operators.checkpoints import cut
from coatcast.operators.cohort import get_labelled_dogs, get_trait_columns
from coatcast.operators.frames import build_param_grid, union_all
from coatcast.operators.hits import get_min_p_per_snp, select_top_snps, with_match_count
from coatcast.operators.partitioning import skew_aware_join
from coatcast.operators.quality import summarise_calls
from coatcast.session import run_concurrently
from coatcast.settings import COLOURS, COMPOSITES, TOP_COUNT
from coatcast.sources.runs import Run
from coatcast.sources.snp_lists import parse_valid_entries, list_files, parse_lists
from coatcast.sources.tables import read_table, read_tables


def snp_list_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import SNP lists with varying layouts into one table, deduplicated by trait and SNP id.

    Rejected files and lines are quarantined with the reason.
    """
    parsed = parse_lists(read_table(spark, source, "snp_list_lines"))
    snps = (
        parsed.filter("reason IS NULL")
        .groupBy("trait", "snp_id")
        .agg(F.count("*").alias("n_lines"), F.min("p").alias("p"))
    )
    rejected = parsed.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "line", "reason"
    )
    with Run.start(spark, output) as run:
        _, n_rejected = run_concurrently(
            spark,
            partial(run.write_table, "snps", snps, ["trait"]),
            partial(run.write_table, "quarantine", rejected),
        )
        run.report("quarantined_lines", n_rejected)
    return run.read_table("snps")


def top_snps_report(
    spark: SparkSession, source: str, *, count: int = TOP_COUNT
) -> DataFrame:
    """Return each trait's most significant listed SNPs, along with the number of SNPs in its lists."""
    snps = cut(
        get_min_p_per_snp(
            parse_valid_entries(read_table(spark, source, "snp_list_lines"))
        )
    )
    list_sizes = snps.groupBy("trait").agg(F.count("*").alias("list_size"))
    return (
        select_top_snps(snps, count)
        .join(list_sizes, "trait")
        .select("trait", "place", "snp_id", "p", "list_size")
    )


def extract_listed_variants(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snp_lists: str | None = None
) -> DataFrame:
    """Filter a genotype set to the SNPs listed for any colour.

    Writes the filtered set and the unmatched ids. Returns every listed id with its match statistics.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    entries = parse_valid_entries(
        read_table(spark, snp_lists or source, "snp_list_lines")
    )
    entries_by_id = entries.filter(col("trait").isin(*COLOURS)).groupBy("snp_id")
    listed_ids = cut(
        entries_by_id.agg(sort_array(collect_set("trait")).alias("traits"))
    )
    matched_variants = skew_aware_join(
        variants.withColumn("snp_id", canonical_variant_id()),
        listed_ids.drop("traits"),
        ["snp_id"],
        "variant_no",
    )
    extracted = summarise_calls(matched_variants, keep_calls=True).select(
        *variants.columns, "snp_id", "obs_ct"
    )
    with Run.start(spark, output) as run:
        run_concurrently(
            spark,
            partial(run.write_table, "variants", extracted),
            partial(run.write_table, "dogs", dogs),
        )
        match_stats = (
            run.read_table("variants")
            .groupBy("snp_id")
            .agg(
                F.count("*").alias("n_variants"),
                F.min("variant_no").alias("first_variant_no"),
                expr("sum(obs_ct div 2) AS n_calls"),
            )
        )
        match_report = cut(
            listed_ids.join(match_stats, "snp_id", "left").fillna(
                0, ["n_variants", "n_calls"]
            )
        )
        unmatched_ids = match_report.filter("n_variants = 0").select("snp_id")
        run.report(
            "ids_not_found", run.write_text_table("ids_not_found.tsv", unmatched_ids)
        )
    return match_report


def trait_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Report each trait's SNP and label counts and the first reason dataset and selection jobs would skip it."""
    lines, variants, dogs, phenotypes = read_tables(
        spark, source, "snp_list_lines", "variants", "dogs", "phenotypes"
    )
    phenotype_traits = list(get_trait_columns(phenotypes))
    trait_dfs = [
        with_match_count(
            parse_valid_entries(lines).select("trait", "snp_id").distinct(), variants
        ),
        list_files(lines).select("trait", "file_path"),
        get_labelled_dogs(dogs, phenotypes, phenotype_traits).select("trait", "label"),
        build_param_grid(spark, trait=phenotype_traits),
    ]
    counts = (
        union_all(trait_dfs)
        .groupBy("trait")
        .agg(
            expr("count(file_path) AS n_files"),
            expr("count(snp_id) AS n_ids"),
            expr("ifnull(sum(matches), 0) AS n_variants"),
            expr("count_if(label = 0) AS n_controls"),
            expr("count_if(label = 1) AS n_cases"),
        )
    )
    status = (
        when(col("trait").isin(*COMPOSITES), "excluded")
        .when(~col("trait").isin(phenotype_traits), "no_phenotype")
        .when(expr("n_files = 0"), "no_list")
        .when(expr("n_ids = 0"), "empty_list")
        .when(expr("n_variants = 0"), "no_match")
        .when(expr("n_controls = 0 OR n_cases = 0"), "one_label")
        .otherwise("ready")
    )
    return counts.withColumn("status", status).drop("n_files")
