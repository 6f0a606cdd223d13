"""Genome-wide association tests on the sequenced dogs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, ifnull, lit

from coatcast.functions.columns import canonical_variant_id
from coatcast.models.preparation import split_dogs
from coatcast.operators.association import (
    CELL_COLUMNS,
    compute_dosage_counts,
    linear_association,
    logistic_association,
)
from coatcast.operators.checkpoints import collect_bounded, cut
from coatcast.operators.cohort import (
    list_traits,
    get_valid_answers,
    get_labelled_dogs,
    share_cohort,
    get_sheet_columns,
    get_trait_columns,
    get_dogs_with_values,
)
from coatcast.operators.frames import union_all
from coatcast.operators.hits import named_variants
from coatcast.operators.quality import filter_common_snps
from coatcast.session import run_concurrently
from coatcast.settings import COLOURS, P_THRESHOLD
from coatcast.sources.results import get_study_hits, write_result_files
from coatcast.sources.runs import Run
from coatcast.sources.snp_lists import write_snp_lists
from coatcast.sources.tables import read_table, read_tables

_TEST_RESULT_COLUMNS = ("obs_ct", "fit", "odds_ratio", "se", "p")


def colour_gwas_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    colours: Sequence[str] = COLOURS,
    threshold: float = P_THRESHOLD,
) -> DataFrame:
    """Test every variant against every colour by logistic regression, and list the significant SNPs.

    Writes a result file and a SNP list per colour, overwriting earlier runs, and reports the significant
    SNP counts. Set ``phenotypes`` to a sheet or source if the genotype set has no phenotypes.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    labelled_dogs = get_labelled_dogs(
        dogs, read_table(spark, phenotypes or source, "phenotypes"), colours
    )
    with Run.start(spark, output) as run:
        write_associations(run, variants, labelled_dogs, colours, threshold)
    is_significant = ifnull(col("p") < threshold, lit(False)).alias("significant")
    return run.read_table("tests").select(
        "trait", "variant_no", *_TEST_RESULT_COLUMNS, is_significant
    )


def write_associations(
    run: Run,
    variants: DataFrame,
    labelled_dogs: DataFrame,
    colours: Sequence[str],
    threshold: float,
) -> None:
    """Test all colours in a single scan of the genotypes and write the outputs of :func:`colour_gwas_job`."""
    sites = variants.select(
        "variant_no", "chrom", "pos", canonical_variant_id().alias("snp_id"), "dosages"
    )
    associations = logistic_association(sites, share_cohort(labelled_dogs, colours))
    run.write_table(
        "tests",
        associations.select(
            "trait", "variant_no", "chrom", "pos", "snp_id", *_TEST_RESULT_COLUMNS
        ),
    )
    results = run.read_table("tests")
    _, snp_counts = run_concurrently(
        run.spark,
        partial(write_result_files, run, results, colours),
        partial(write_snp_lists, run, results.filter(col("p") < threshold), colours),
    )
    run.report("significant_snps", snp_counts)


def trait_dosage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the label-by-dosage contingency table per colour and variant, used for tests and SNP scores."""
    variants, dogs, phenotypes = read_tables(
        spark, source, "variants", "dogs", "phenotypes"
    )
    counts = compute_dosage_counts(
        variants.select("variant_no", "dosages"),
        share_cohort(get_labelled_dogs(dogs, phenotypes)),
    )
    return counts.selectExpr(
        "trait",
        "variant_no",
        *CELL_COLUMNS,
        "control_missing + case_missing AS n_missing",
    )


def linear_gwas(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    measure: str = "height_cm",
    phenotypes: str | None = None,
) -> DataFrame:
    """Test every variant against a quantitative trait by linear regression, then write and return the results.

    ``measure`` is any numeric column of the dogs table, or of the ``phenotypes`` sheet or source if provided.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    measurements = read_table(spark, phenotypes, "phenotypes") if phenotypes else dogs
    cohort = share_cohort(
        get_dogs_with_values(dogs, get_valid_answers(measurements, [measure])),
        [measure],
    )
    sites = variants.select(
        "variant_no", canonical_variant_id().alias("snp_id"), "dosages"
    )
    with Run.start(spark, output) as run:
        run.write_table("tests", linear_association(sites, cohort).drop("trait"))
    return run.read_table("tests").drop("snp_id")


def sheet_gwas_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    traits: Sequence[str] | None = None,
    threshold: float = P_THRESHOLD,
) -> DataFrame:
    """Run a GWAS on a phenotype sheet, using logistic regression for binary traits and linear for quantitative ones.

    ``traits`` accepts column names or short names, and defaults to all non-composite traits. A trait
    is binary if all its non-missing values are 0 or 1. Writes a result file and a SNP list per trait, and
    reports the trait types and significant SNP counts.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    sheet = read_table(spark, phenotypes or source, "phenotypes")
    column_to_trait = {
        column: trait for trait, column in get_trait_columns(sheet).items()
    }
    traits = (
        list_traits(sheet)
        if traits is None
        else sorted({column_to_trait.get(name, name) for name in traits})
    )
    answers = cut(get_valid_answers(sheet, traits))
    quantitative = collect_bounded(
        answers.filter("answer NOT IN (0, 1)").select("trait").distinct(), "traits"
    )["trait"]
    quantitative, samples = sorted(quantitative.to_pylist()), get_dogs_with_values(
        dogs, answers
    )
    binary = [trait for trait in traits if trait not in quantitative]
    labelled_dogs = samples.filter(col("trait").isin(binary)).withColumn(
        "label", expr("int(value)")
    )

    sites = variants.select(
        "variant_no", "chrom", "pos", canonical_variant_id().alias("snp_id"), "dosages"
    )
    logistic_results = logistic_association(
        sites.filter(lit(bool(binary))), share_cohort(labelled_dogs, binary)
    )
    linear_results = linear_association(
        sites.filter(lit(bool(quantitative))), share_cohort(samples, quantitative)
    )
    linear_results = linear_results.selectExpr(
        "*", "'measured' AS kind", "if(p IS NULL, 'none', 'linear') AS fit"
    )
    associations = union_all(
        [logistic_results.withColumn("kind", lit("binary")), linear_results]
    )
    result_columns = ("kind", "obs_ct", "fit", "odds_ratio", "beta", "se", "p")
    with Run.start(spark, output) as run:
        run.write_table(
            "tests",
            associations.select(
                "trait", "variant_no", "chrom", "pos", "snp_id", *result_columns
            ),
        )
        results = run.read_table("tests")
        sheet_columns = get_sheet_columns(sheet)
        _, snp_counts = run_concurrently(
            spark,
            partial(
                write_result_files, run, results, binary, quantitative, sheet_columns
            ),
            partial(
                write_snp_lists,
                run,
                results.filter(col("p") < threshold),
                traits,
                sheet_columns,
            ),
        )
        run.report("kinds", {"binary": binary, "measured": quantitative})
        run.report("significant_snps", snp_counts)
    is_significant = ifnull(col("p") < threshold, lit(False)).alias("significant")
    return results.select("trait", "variant_no", *result_columns, is_significant)


def training_only_gwas(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = P_THRESHOLD,
) -> DataFrame:
    """Find significant SNPs using only the training set, so test data cannot leak into feature selection.

    Writes a SNP list per colour and the IDs of the held-out dogs. Returns the significant associations.
    """
    variants, dogs, phenotypes = read_tables(
        spark, source, "variants", "dogs", "phenotypes"
    )
    samples = split_dogs(get_labelled_dogs(dogs, phenotypes))
    sites = filter_common_snps(variants).select(
        "variant_no", canonical_variant_id().alias("snp_id"), "dosages"
    )
    hits = logistic_association(
        sites, share_cohort(samples.filter("NOT is_test"))
    ).filter(col("p") < threshold)
    with Run.start(spark, output) as run:
        run_concurrently(
            spark,
            partial(
                run.write_table,
                "tests",
                hits.select("trait", "variant_no", "snp_id", *_TEST_RESULT_COLUMNS),
            ),
            partial(
                run.write_text_table,
                "held_out_dogs.tsv",
                samples.filter("is_test").select("trait", "iid"),
            ),
        )
        run.report(
            "significant_snps", write_snp_lists(run, run.read_table("tests"), COLOURS)
        )
    return run.read_table("tests").select(
        "trait", "variant_no", "obs_ct", "odds_ratio", "p"
    )


def hit_replication(
    spark: SparkSession, source: str, *, threshold: float = P_THRESHOLD
) -> DataFrame:
    """Retest the external study's hits in our cohort and flag those that replicate."""
    variants, dogs, phenotypes, results = read_tables(
        spark, source, "variants", "dogs", "phenotypes", "assoc_results"
    )
    hits, cohort = run_concurrently(
        spark,
        partial(
            named_variants,
            variants,
            get_study_hits(results, threshold).withColumnRenamed("p", "study_p"),
        ),
        partial(share_cohort, get_labelled_dogs(dogs, phenotypes)),
    )
    return logistic_association(hits.drop("snp_id"), cohort).select(
        "trait",
        "variant_no",
        "study_p",
        col("odds_ratio").alias("own_odds_ratio"),
        col("p").alias("own_p"),
        ifnull(col("p") < threshold, lit(False)).alias("replicated"),
    )
