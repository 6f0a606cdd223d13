"""The two genotype quality control (QC) stages, plus variant-level and dog-level QC reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    when,
)

from coatcast.functions.calls import unpack_dosages
from coatcast.functions.columns import canonical_variant_id, is_biallelic_snp
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.frames import cross_join_params, build_param_grid, union_all
from coatcast.operators.linkage import SITE_COLUMNS, LinkageRule
from coatcast.operators.partitioning import skew_aware_join
from coatcast.operators.pruning import pruned_variants, with_kept_flag
from coatcast.operators.quality import (
    COUNT_COLUMNS,
    FREQUENCY_COLUMNS,
    filter_biallelic_snps,
    filter_common_snps,
    repeated_ids,
    flag_qc_failures,
    filter_qc_passing_snps,
    summarise_calls,
)
from coatcast.operators.reshape import count_calls_per_dog
from coatcast.session import run_concurrently
from coatcast.settings import MAX_R2, MIN_HWE_P, MIN_MAF, WINDOW_BASES
from coatcast.sources.runs import Run
from coatcast.sources.tables import read_table, read_tables

_VARIANT_COLUMNS = ("variant_no", "chrom", "pos", "snp", "ref_allele", "alt_allele")


def hard_filter_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_maf: float = MIN_MAF,
) -> DataFrame:
    """Run the first QC stage: keep biallelic SNPs with a minor allele frequency (MAF) of at least ``min_maf``.

    Writes the filtered genotype set and frequency reports from before and after the MAF filter,
    and reports the variant count after each step. Returns the written variants without dosages.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    with Run.start(spark, output) as run:
        write_hard_filtered(run, variants, dogs, min_maf)
    return run.read_table("variants").drop("dosages")


def write_hard_filtered(
    run: Run, variants: DataFrame, dogs: DataFrame, min_maf: float
) -> None:
    """Write the outputs of :func:`hard_filter_job`, scanning raw calls once and writing retained calls once."""
    raw_metrics = Observation()
    summary = summarise_calls(
        filter_biallelic_snps(variants.observe(raw_metrics, F.count("*").alias("n"))),
        keep_calls=True,
    )
    is_common = col("maf") >= min_maf
    snps = summary.select(
        *_VARIANT_COLUMNS,
        *FREQUENCY_COLUMNS,
        when(is_common, col("dosages")).alias("dosages"),
    )
    run.write_tables(
        ["variants", "rare"], snps, when(is_common, "variants").otherwise("rare")
    )
    common_snps, rare_snps = (
        run.read_table(name).drop("dosages") for name in ("variants", "rare")
    )
    n_snp, n_maf, _ = run_concurrently(
        run.spark,
        partial(
            run.write_text_table, "frequencies_before.tsv", common_snps.union(rare_snps)
        ),
        partial(run.write_text_table, "frequencies_after.tsv", common_snps),
        partial(run.write_table, "dogs", dogs),
    )
    run.report(
        "variant_counts",
        {"raw": raw_metrics.get["n"], "biallelic_snp": n_snp, "frequent": n_maf},
    )


def situational_filter_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_hwe_p: float = MIN_HWE_P,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
    min_maf: float = MIN_MAF,
) -> DataFrame:
    """Run the second QC stage: Hardy-Weinberg (HWE) filtering, canonical id assignment and LD pruning.

    The source may be raw or hard-filtered. Writes the lists of kept and pruned variants, the
    duplicate ids and the final genotype set. Returns the variants that pass HWE, with a ``kept`` flag.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    with Run.start(spark, output) as run:
        return write_analysis_ready(
            run,
            filter_qc_passing_snps(variants, min_maf, min_hwe_p),
            dogs,
            LinkageRule(window, max_r2),
        )


def write_analysis_ready(
    run: Run, passing_snps: DataFrame, dogs: DataFrame, rule: LinkageRule
) -> DataFrame:
    """Assign canonical ids to QC-passing SNPs, LD-prune them and write the :func:`situational_filter_job` outputs."""
    renamed = passing_snps.withColumn("snp", canonical_variant_id()).select(
        *_VARIANT_COLUMNS, "maf", "dosages"
    )
    renamed, n_passing = checkpoint_and_sum(renamed, columnar=True)
    flagged = with_kept_flag(renamed, rule)
    pruning_results = flagged.selectExpr("variant_no", "snp AS snp_id", "maf", "kept")
    n_final, n_duplicate_ids, *_ = run_concurrently(
        run.spark,
        partial(run.write_table, "variants", flagged.filter("kept").drop("kept")),
        partial(
            run.write_text_table,
            "repeated_ids.tsv",
            repeated_ids(renamed.withColumnRenamed("snp", "snp_id")),
        ),
        partial(
            run.write_text_table,
            "kept.tsv",
            pruning_results.filter("kept").select("variant_no", "snp_id"),
        ),
        partial(
            run.write_text_table,
            "pruned.tsv",
            pruning_results.filter("NOT kept").select("variant_no", "snp_id"),
        ),
        partial(run.write_table, "dogs", dogs),
    )
    run.report("repeated_ids", n_duplicate_ids)
    run.report("variant_counts", {"in_equilibrium": n_passing, "final": n_final})
    return pruning_results


def genotype_peek(
    spark: SparkSession,
    source: str,
    *,
    iids: Sequence[str] = ("117", "95"),
    count: int = 20,
) -> DataFrame:
    """Preview the given dogs' calls at the first ``count`` variants, with total variant and dog counts.

    Returns no rows if none of the dogs is in the genotype set.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    slot_exprs = [F.min(when(col("iid") == iid, col("slot"))) for iid in iids]
    first_variants = variants.select("variant_no").orderBy("variant_no").limit(count)
    total_variants, (total_dogs, *slots), (max_variant_no,) = run_concurrently(
        spark,
        variants.count,
        dogs.agg(F.count("*"), *slot_exprs).first,
        first_variants.agg(F.max("variant_no")).first,
    )
    # A literal upper bound allows predicate pushdown, so the scan skips the calls in later row groups.
    preview = variants.filter(
        (col("variant_no") <= max_variant_no)
        & lit(any(slot is not None for slot in slots))
    )
    dosage_cols = [
        get("dosages", lit(slot).try_cast("int")).cast("int").alias(f"dosage_{iid}")
        for iid, slot in zip(iids, slots)
    ]
    total_cols = [
        expr(f"{total_variants}L AS total_variants"),
        expr(f"{total_dogs}L AS total_dogs"),
    ]
    return preview.withColumn("dosages", unpack_dosages("dosages")).select(
        "variant_no", "snp", *dosage_cols, *total_cols
    )


def variant_kind_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, proportion and position range of SNPs, multi-allelic variants and indels per chromosome."""
    kind = when(is_biallelic_snp(), "snp").when(
        col("alt_allele").contains(","), "multi_allelic"
    )
    counts = (
        read_table(spark, source, "variants")
        .groupBy("chrom", kind.otherwise("indel").alias("kind"))
        .agg(
            F.count("*").alias("n_variants"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )
    share = col("n_variants") / F.sum("n_variants").over(Window.partitionBy("chrom"))
    return counts.select(
        "chrom", "kind", "n_variants", share.alias("share"), "first_pos", "last_pos"
    )


def allele_frequencies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return genotype counts, missing call counts and allele frequencies for every variant."""
    summary = summarise_calls(
        read_table(spark, source, "variants").select("variant_no", "dosages")
    )
    with Run.start(spark, output) as run:
        run.write_table(
            "frequencies",
            summary.select("variant_no", *COUNT_COLUMNS, *FREQUENCY_COLUMNS),
        )
    return run.read_table("frequencies")


def hwe_exact_test(
    spark: SparkSession, source: str, *, min_hwe_p: float = MIN_HWE_P
) -> DataFrame:
    """Test every variant for Hardy-Weinberg equilibrium; a failure suggests a genotyping error."""
    variants = read_table(spark, source, "variants").select("variant_no", "dosages")
    passes_hwe = col("hwe_p").isNull() | (col("hwe_p") >= min_hwe_p)
    return summarise_calls(variants, equilibrium=True).select(
        "variant_no", "het", "hwe_p", passes_hwe.alias("passes")
    )


def canonical_variant_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the mapping from source variant names to canonical ids, and report duplicate ids."""
    variants = read_table(spark, source, "variants")
    variant_ids = variants.select(
        "variant_no",
        col("snp").alias("old_name"),
        canonical_variant_id().alias("snp_id"),
    )
    duplicate_ids = cut(repeated_ids(variant_ids))
    id_map = skew_aware_join(
        variant_ids, duplicate_ids, ["snp_id"], "variant_no", "left"
    ).selectExpr(
        *variant_ids.columns,
        "ifnull(n_sharing, 1) AS n_sharing",
        "ifnull(first_variant_no, variant_no) AS first_variant_no",
    )
    with Run.start(spark, output) as run:
        _, n_duplicate_ids = run_concurrently(
            spark,
            partial(run.write_table, "id_map", id_map),
            partial(run.write_text_table, "repeated_ids.tsv", duplicate_ids),
        )
        run.report("repeated_ids", n_duplicate_ids)
    return run.read_table("id_map")


def filter_funnel(
    spark: SparkSession,
    source: str,
    *,
    min_maf: float = MIN_MAF,
    min_hwe_p: float = MIN_HWE_P,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
) -> DataFrame:
    """Count the variants remaining per chromosome after each QC filter and after LD pruning."""
    qc_results = flag_qc_failures(
        read_table(spark, source, "variants"), min_maf, min_hwe_p
    )
    qc_results = cut(qc_results.select(*SITE_COLUMNS, "maf", "failed"), columnar=True)
    pruned = pruned_variants(
        qc_results.filter("failed IS NULL"), [LinkageRule(window, max_r2)]
    )
    filter_outcomes = union_all(
        [
            qc_results.select("chrom", "failed"),
            pruned.selectExpr("chrom", "'ld' AS failed"),
        ]
    )
    counts = filter_outcomes.groupBy("chrom").agg(
        expr("count_if(failed IS DISTINCT FROM 'ld') AS n_raw"),
        *(
            expr(f"count_if(failed = '{stage}') AS lost_{stage}")
            for stage in ("snp", "maf", "hwe", "ld")
        ),
    )
    return counts.selectExpr(
        "chrom",
        "n_raw",
        "n_raw - lost_snp AS n_snp",
        "n_snp - lost_maf AS n_maf",
        "n_maf - lost_hwe AS n_hwe",
        "n_hwe - lost_ld AS n_final",
    )


def filter_setting_grid(
    spark: SparkSession,
    source: str,
    *,
    maf_limits: Sequence[float] = (0.0016, 0.005, 0.01, 0.05),
    hwe_limits: Sequence[float] = (1e-10, 1e-6, 0.001),
) -> DataFrame:
    """Count the SNPs that each combination of MAF and HWE thresholds would drop and keep."""
    params = {"min_maf": maf_limits, "min_hwe_p": hwe_limits}
    snps = filter_biallelic_snps(read_table(spark, source, "variants")).select(
        "dosages"
    )
    qc_results = cross_join_params(
        summarise_calls(snps, equilibrium=True), **params
    ).selectExpr(
        *params,
        "ifnull(maf < min_maf, true) AS too_rare",
        "hwe_p < min_hwe_p AS out_of_hwe",
    )
    return (
        union_all([qc_results, build_param_grid(spark, **params)])
        .groupBy(*params)
        .agg(
            expr("count_if(too_rare) AS n_too_rare"),
            expr("count_if(NOT too_rare AND out_of_hwe) AS n_out_of_hwe"),
            expr("count_if(NOT too_rare AND NOT out_of_hwe) AS n_kept"),
        )
    )


def maf_spectrum(
    spark: SparkSession, source: str, *, min_maf: float = MIN_MAF
) -> DataFrame:
    """Return a histogram of minor allele frequencies in 1% bins, before and after the MAF filter."""
    snps = summarise_calls(
        filter_biallelic_snps(read_table(spark, source, "variants")).select("dosages")
    )
    binned = snps.filter("obs_ct > 0").selectExpr(
        "int(least(100 * minor_ct div obs_ct, 49)) AS bin", "maf"
    )
    return (
        union_all([binned, build_param_grid(spark, bin=range(50))])
        .groupBy("bin")
        .agg(
            F.count("maf").alias("n_before"),
            count_if(col("maf") >= min_maf).alias("n_after"),
        )
    )


def approx_maf_quantiles(
    spark: SparkSession, source: str, *, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate MAF quantiles of the SNPs on each chromosome, with a rank error of at most 0.1%."""
    snps = summarise_calls(
        filter_biallelic_snps(read_table(spark, source, "variants")).select(
            "chrom", "dosages"
        )
    )
    quantiles = percentile_approx("maf", [percent / 100 for percent in percents], 1000)
    return (
        snps.filter("maf IS NOT NULL")
        .groupBy("chrom")
        .agg(F.count("*").alias("n"), quantiles.alias("maf"))
        .select(
            "chrom", "n", inline(arrays_zip(lit(list(percents)).alias("pct"), "maf"))
        )
        .select("chrom", "pct", "n", "maf")
    )


def dog_call_rates(
    spark: SparkSession, source: str, *, min_maf: float = MIN_MAF
) -> DataFrame:
    """Compute each dog's call rate and heterozygosity rate on hard-filtered variants to find low-quality samples."""
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    return count_calls_per_dog(filter_common_snps(variants, min_maf), dogs).selectExpr(
        "*",
        "try_divide(n_called, n_called + n_missing) AS call_rate",
        "try_divide(n_het, n_called) AS het_rate",
    )
