"""Build, read, validate and preprocess the dog-by-SNP datasets used to train classifiers."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from coatcast.functions.calls import unpack_dosages
from coatcast.functions.columns import floor_div
from coatcast.models.preparation import (
    Scaler,
    compute_feature_statistics,
    scale_examples,
    split_examples,
    with_holdout,
)
from coatcast.operators.checkpoints import collect_records, cut
from coatcast.operators.cohort import (
    list_traits,
    get_phenotyped_dogs,
    share_cohort,
    broadcast_full_cohort,
)
from coatcast.operators.partitioning import with_join_hint
from coatcast.operators.quality import filter_common_snps
from coatcast.operators.ranking import with_rank
from coatcast.operators.reshape import transpose_by_dog, cut_packed, variants_per_task
from coatcast.session import run_concurrently
from coatcast.settings import COMPOSITES
from coatcast.sources.datasets import DatasetFiles, write_dataset_files
from coatcast.sources.runs import Run
from coatcast.sources.snp_lists import list_files, listed_variants, read_lists
from coatcast.sources.tables import read_table, read_tables


def dataset_export_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    snp_lists: str | None = None,
    list_prefix: str = "",
    exclude: Sequence[str] = COMPOSITES,
) -> DataFrame:
    """Write a dog-by-SNP CSV dataset for every phenotype trait whose SNP list matches at least one variant.

    Missing calls and labels are left empty. Also writes the SNP count per trait in descending order and
    reports skipped traits. Returns the rows of all datasets. ``list_prefix`` selects the SNP lists
    whose file names have that prefix before ``SNP_``.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    sheet = read_table(spark, phenotypes or source, "phenotypes")
    snp_list_lines = read_lists(spark, snp_lists or source, list_prefix)
    traits = list_traits(sheet, exclude)
    features = cut_packed(listed_variants(variants, snp_list_lines, traits))
    with Run.start(spark, output) as run:
        rows, listed_traits = run_concurrently(
            spark,
            partial(write_datasets, run, features, dogs, sheet, traits),
            partial(
                collect_records,
                list_files(snp_list_lines).select("trait").distinct(),
                "traits with lists",
            ),
        )
        skipped = [trait for trait in traits if trait not in run.reports["snp_counts"]]
        run.report(
            "skipped",
            {
                trait: "no_variants" if {"trait": trait} in listed_traits else "no_list"
                for trait in skipped
            },
        )
    unpacked = rows.withColumn("features", unpack_dosages("features"))
    return unpacked.selectExpr(
        "trait", "dog_id", "label", "bigint(size(features)) AS snp_count", "features"
    )


def write_datasets(
    run: Run,
    features: DataFrame,
    dogs: DataFrame,
    sheet: DataFrame,
    traits: Sequence[str],
) -> DataFrame:
    """Write and return the datasets for :func:`dataset_export_job` from each trait's checkpointed feature variants."""
    samples = with_join_hint(get_phenotyped_dogs(dogs, sheet, traits))
    cohort = share_cohort(samples.drop("label"), traits)
    labelled_dogs = transpose_by_dog(features, cohort, ["trait"], ["variant_no"]).join(
        samples, ["trait", "iid"]
    )
    rows = cut(
        labelled_dogs.selectExpr(
            "trait", "iid AS dog_id", "label", "dosages AS features"
        )
    )
    counts_df = (
        features.groupBy("trait")
        .agg(count("*").alias("snp_count"))
        .orderBy(desc("snp_count"), "trait")
    )
    snp_counts = {
        row["trait"]: row["snp_count"] for row in collect_records(counts_df, "traits")
    }
    max_cohort_size = max([1, *map(len, cohort.value.values())])
    n_parts = min(
        max_cohort_size,
        math.ceil(
            max(snp_counts.values(), default=1) / variants_per_task(features, cohort)
        ),
    )
    run_concurrently(
        run.spark,
        partial(write_dataset_files, run, rows, features, traits, n_parts),
        partial(run.write_text_table, "snp_counts.tsv", counts_df),
    )
    run.report("snp_counts", snp_counts)
    return rows


def genotype_transpose(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    stretch_bases: int = 10_000_000,
) -> DataFrame:
    """Write the hard-filtered calls as one row per dog and genomic bin, for efficient per-dog reads.

    Files are sorted by dog, so filtering on a single dog skips most data pages. Also writes a lookup
    table that maps each position in the dosage arrays to its variant.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    genomic_bin = floor_div("pos", stretch_bases).alias("stretch")
    group_keys = ["chrom", "stretch"]
    sort_keys = ["pos", "variant_no"]
    sites = cut(
        filter_common_snps(variants).select(
            "chrom", genomic_bin, *sort_keys, "dosages"
        ),
        columnar=True,
    )
    rows = transpose_by_dog(
        sites, broadcast_full_cohort(dogs), group_keys, sort_keys
    ).select("iid", *group_keys, "dosages")
    with Run.start(spark, output) as run:
        run_concurrently(
            spark,
            lambda: run.write_table("calls_by_dog", rows.sortWithinPartitions("iid")),
            lambda: run.write_table(
                "list_places", with_rank(sites.drop("dosages"), group_keys, sort_keys)
            ),
        )
    return run.read_table("calls_by_dog").withColumn(
        "dosages", unpack_dosages("dosages")
    )


def dataset_csv_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import dataset files with varying SNP columns into one table of labelled feature arrays.

    Also writes each trait's feature names in array order, and quarantines non-dataset files and malformed lines.
    """
    files = DatasetFiles(read_table(spark, source, "dataset_lines"))
    parsed = files.parse()
    valid_rows = parsed.filter("reason IS NULL").select(
        "line_id", "trait", "dog_id", "label", "features"
    )
    rejected_rows = parsed.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "line", "reason"
    )
    with Run.start(spark, output) as run:
        *_, n_rejected = run_concurrently(
            spark,
            partial(run.write_table, "rows", valid_rows, ["trait"]),
            partial(run.write_table, "feature_names", files.feature_names()),
            partial(run.write_table, "quarantine", rejected_rows),
        )
        run.report("quarantined_lines", n_rejected)
    return run.read_table("rows")


def dataset_file_audit(
    spark: SparkSession, source: str, *, ignore: Sequence[str] = COMPOSITES
) -> DataFrame:
    """Report whether each file in the dataset folders is usable for training, with the reason if it is not."""
    return DatasetFiles(read_table(spark, source, "dataset_lines"), ignore).audit()


def holdout_split(
    spark: SparkSession, source: str, *, ignore: Sequence[str] = COMPOSITES
) -> DataFrame:
    """Return a deterministic 80/20 train/test split of each trait's examples."""
    examples = DatasetFiles(
        read_table(spark, source, "dataset_lines"), ignore
    ).examples()
    return with_holdout(
        examples.selectExpr("example_id AS line_id", "trait", "dog_id", "label"),
        "dog_id",
        "line_id",
    )


def feature_scaling(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    ignore: Sequence[str] = COMPOSITES,
) -> DataFrame:
    """Impute and standardise every feature using statistics from the training set only.

    Writes the scaled rows partitioned by ``is_test``, and saves and returns the statistics.
    """
    files = DatasetFiles(read_table(spark, source, "dataset_lines"), ignore)
    examples = split_examples(files.examples())
    statistics = compute_feature_statistics(examples).join(
        files.feature_names(), ["trait", "position"]
    )
    with Run.start(spark, output) as run:
        scaler_columns = [
            "trait",
            "position",
            "feature",
            *Scaler._fields,
            "test_square_sum",
        ]
        run.write_table("scalers", statistics.select(*scaler_columns))
        run.write_table(
            "scaled", scale_examples(examples, run.read_table("scalers")), ["is_test"]
        )
    return run.read_table("scalers").drop("position")
