"""Per-variant statistics of the calls, and the filters that rest on them."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, when

from coatcast.functions.calls import decode_dosages, count_genotypes, packed_array
from coatcast.functions.columns import is_biallelic_snp
from coatcast.functions.distributions import hardy_weinberg_exact_p
from coatcast.settings import MIN_HWE_P, MIN_MAF

COUNT_COLUMNS = ("hom_ref", "het", "hom_alt", "n_missing")
FREQUENCY_COLUMNS = ("obs_ct", "alt_freq", "maf")


def with_frequencies(counts: DataFrame) -> DataFrame:
    """Add ``obs_ct``, ``minor_ct``, ``alt_freq`` and ``maf`` to counts of the three genotypes."""
    return counts.selectExpr(
        "*",
        "2 * (hom_ref + het + hom_alt) AS obs_ct",
        "het + 2 * least(hom_ref, hom_alt) AS minor_ct",
    ).selectExpr(
        "*",
        "try_divide(het + 2 * hom_alt, obs_ct) AS alt_freq",
        "try_divide(minor_ct, obs_ct) AS maf",
    )


def summarise_calls(
    variants: DataFrame, *, equilibrium: bool = False, keep_calls: bool = False
) -> DataFrame:
    """Replace ``dosages`` by genotype counts and allele frequencies, in one pass without a shuffle.

    ``equilibrium`` adds ``hwe_p``, the exact Hardy-Weinberg test, which is null without calls.
    ``keep_calls`` keeps ``dosages``, packed.
    """
    fields = [f"{name} bigint" for name in COUNT_COLUMNS]
    fields += ["hwe_p double"] * equilibrium + ["dosages binary"] * keep_calls

    @arrow_udf(", ".join(fields))
    def call_summary(dosages: pa.Array) -> pa.Array:
        calls, lengths = decode_dosages(dosages)
        counts = count_genotypes(calls)
        called = counts.sum(axis=1)
        columns = dict(zip(COUNT_COLUMNS, [*counts.T, lengths - called]))
        if equilibrium:
            columns["hwe_p"] = pa.array(
                hardy_weinberg_exact_p(counts), mask=called == 0
            )
        if keep_calls:
            columns["dosages"] = packed_array(calls, lengths)
        return pa.record_batch(columns).to_struct_array()

    # Declared non-deterministic only so that filters on the summary do not compute it again.
    summarised = variants.withColumn(
        "summary", call_summary.asNondeterministic()("dosages")
    )
    others = [name for name in variants.columns if name != "dosages"]
    return with_frequencies(summarised.select(*others, "summary.*"))


def filter_biallelic_snps(variants: DataFrame) -> DataFrame:
    """The variants with exactly two alleles of one base each."""
    return variants.filter(is_biallelic_snp())


def filter_common_snps(variants: DataFrame, min_maf: float = MIN_MAF) -> DataFrame:
    """The hard filters: biallelic SNPs with a minor allele frequency of at least ``min_maf``."""
    return summarise_calls(filter_biallelic_snps(variants), keep_calls=True).filter(
        col("maf") >= min_maf
    )


def flag_qc_failures(
    variants: DataFrame, min_maf: float = MIN_MAF, min_hwe_p: float = MIN_HWE_P
) -> DataFrame:
    """Summarise all variants and name the first filter that each ``failed``: snp, maf, hwe or null."""
    failed = (
        when(~is_biallelic_snp(), "snp")
        .when(col("maf").isNull() | (col("maf") < min_maf), "maf")
        .when(col("hwe_p") < min_hwe_p, "hwe")
    )
    return summarise_calls(variants, equilibrium=True, keep_calls=True).withColumn(
        "failed", failed
    )


def filter_qc_passing_snps(
    variants: DataFrame, min_maf: float = MIN_MAF, min_hwe_p: float = MIN_HWE_P
) -> DataFrame:
    """The variants that pass every per-variant filter and so enter pruning."""
    return (
        flag_qc_failures(filter_biallelic_snps(variants), min_maf, min_hwe_p)
        .filter("failed IS NULL")
        .drop("failed")
    )


def repeated_ids(variants: DataFrame) -> DataFrame:
    """The ``snp_id`` values that several variants share, with their number and the first of them."""
    return (
        variants.groupBy("snp_id")
        .agg(
            count("*").alias("n_sharing"), F.min("variant_no").alias("first_variant_no")
        )
        .filter("n_sharing > 1")
    )
