"""Streaming jobs for incoming genotype files and association result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, ifnull, lit

from coatcast.functions.columns import canonical_variant_id
from coatcast.operators.hits import get_min_p_per_snp, select_top_snps
from coatcast.operators.quality import flag_qc_failures
from coatcast.session import output_folder
from coatcast.settings import MIN_HWE_P, MIN_MAF, P_THRESHOLD, TOP_COUNT
from coatcast.sources.files import Files
from coatcast.sources.merged_table import MergedTable
from coatcast.sources.results import filter_colour_results
from coatcast.sources.runs import Run
from coatcast.sources.tables import PASSED, SCREENED, read_table, stream_table
from coatcast.streaming.runner import merge_into, run_stream


def stream_variant_filter(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_maf: float = MIN_MAF,
    min_hwe_p: float = MIN_HWE_P,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Prepare incoming genotype files for pruning by applying per-variant QC filters and assigning canonical IDs.

    Appends to ``screened.parquet``, partitioned by ``verdict``: ``passed`` holds variants with their dosages,
    while ``snp``, ``maf`` and ``hwe`` hold rejected variants by the first filter they failed. The source's
    ``dogs`` table is copied too, making the output a genotype set for :func:`situational_filter_job`.
    """
    folder = output_folder(spark, output)
    variants = stream_table(spark, source, "variants", files_per_batch)
    screened = flag_qc_failures(variants, min_maf, min_hwe_p).select(
        *(name for name in variants.columns if name != "dosages"),
        canonical_variant_id().alias("snp_id"),
        "maf",
        "hwe_p",
        expr("if(failed IS NULL, dosages, NULL) AS dosages"),
        ifnull("failed", lit(PASSED)).alias("verdict"),
    )
    if Files(spark).exists(f"{source}/dogs.parquet"):
        with Run.start(spark, folder) as run:
            run.write_table("dogs", read_table(spark, source, "dogs"))
    path = f"{folder}/{SCREENED}.parquet"
    run_stream(
        screened.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", path),
        folder,
        every,
    )
    stored_variants = spark.read.schema(screened.schema).parquet(path)
    return stored_variants.filter(col("verdict") == PASSED).select(
        "variant_no", "snp_id", "maf", "hwe_p"
    )


def stream_top_hits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = TOP_COUNT,
    threshold: float = P_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the most significant SNPs for each colour as result files arrive.

    A SNP's minimum p-value can only decrease, so the top-N list is the only state needed.
    """

    def select_top_hits(df: DataFrame) -> DataFrame:
        return select_top_snps(get_min_p_per_snp(df), count)

    def filter_significant_hits(batch: DataFrame) -> DataFrame:
        return filter_colour_results(batch.filter("snp_id IS NOT NULL"), threshold)

    folder = output_folder(spark, output)
    table = MergedTable(
        spark,
        folder,
        "trait string, place int, snp_id string, p double",
        select_top_hits,
        summary=True,
    )
    results = stream_table(spark, source, "assoc_results", files_per_batch)
    run_stream(merge_into(results, table, filter_significant_hits), folder, every)
    return table.read()
