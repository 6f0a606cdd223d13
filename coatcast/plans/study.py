"""Restartable end-to-end study jobs.

Each stage writes to its own subfolder of the output and records a fingerprint of its settings and
upstream inputs. On restart, a stage is reused only if it completed with the same fingerprint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from coatcast.functions.calls import pack_dosages
from coatcast.models.classifiers import COMPARED, SWEPT
from coatcast.models.preparation import split_dogs
from coatcast.models.training import predict_dogs
from coatcast.operators.cohort import get_labelled_dogs, share_cohort
from coatcast.operators.linkage import LinkageRule
from coatcast.operators.partitioning import with_join_hint
from coatcast.operators.quality import filter_qc_passing_snps
from coatcast.plans.association import write_associations
from coatcast.plans.datasets import write_datasets
from coatcast.plans.quality import write_analysis_ready, write_hard_filtered
from coatcast.plans.training import write_comparison
from coatcast.plans.tuning import write_sweep
from coatcast.session import run_concurrently, output_folder
from coatcast.settings import (
    COLOURS,
    MAX_R2,
    MIN_HWE_P,
    MIN_MAF,
    P_THRESHOLD,
    SWEEP_THRESHOLDS,
    WINDOW_BASES,
)
from coatcast.sources.runs import Run, run_stage
from coatcast.sources.snp_lists import listed_variants, write_snp_lists
from coatcast.sources.tables import read_table, read_tables, table_version


def genotypes_to_hits_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    colours: Sequence[str] = COLOURS,
    min_maf: float = MIN_MAF,
    min_hwe_p: float = MIN_HWE_P,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
    threshold: float = P_THRESHOLD,
) -> DataFrame:
    """Run both QC stages and the association tests on raw genotypes, and return the significant SNPs per colour."""
    pipeline = _StudyPipeline(
        spark, source, phenotypes or source, output_folder(spark, output), colours
    )
    qc_run = pipeline.filter_variants(min_maf, min_hwe_p, LinkageRule(window, max_r2))
    associations = pipeline.test_variants(qc_run, threshold).read_table("tests")
    return associations.filter(col("p") < threshold).select(
        "trait", "variant_no", "snp_id", "odds_ratio", "p"
    )


def genotypes_to_models_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    colours: Sequence[str] = COLOURS,
    min_maf: float = MIN_MAF,
    min_hwe_p: float = MIN_HWE_P,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Run QC, association tests and a threshold sweep on raw genotypes, then build datasets and compare classifiers."""
    pipeline = _StudyPipeline(
        spark, source, phenotypes or source, output_folder(spark, output), colours
    )
    qc_run = pipeline.filter_variants(min_maf, min_hwe_p, LinkageRule(window, max_r2))
    gwas_run = pipeline.test_variants(qc_run, P_THRESHOLD)
    threshold = pipeline.choose_threshold(qc_run, gwas_run, thresholds)
    scores = pipeline.compare_models(
        pipeline.build_datasets(qc_run, gwas_run, threshold)
    )
    return scores.select(
        "trait",
        "model",
        lit(threshold).alias("threshold"),
        "snp_count",
        "n_test",
        "accuracy",
        "f1",
    )


def lists_to_models_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    snp_lists: str | None = None,
    colours: Sequence[str] = COLOURS,
) -> DataFrame:
    """Build datasets from existing SNP lists, then train and compare classifiers.

    Use this to finish a study whose threshold was chosen manually or whose lists come from an external source.
    """
    pipeline = _StudyPipeline(
        spark, source, phenotypes or source, output_folder(spark, output), colours
    )
    return pipeline.compare_models(pipeline.build_listed_datasets(snp_lists or source))


class _StudyPipeline:
    """Pipeline stages for one study. The constructor validates the input schemas before any stage runs."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        phenotypes: str,
        output: str,
        colours: Sequence[str],
    ):
        self._spark = spark
        self._output = output
        self._colours = list(colours)
        self._variants, self._dogs = read_tables(spark, source, "variants", "dogs")
        self._sheet = read_table(spark, phenotypes, "phenotypes")
        self._labelled = get_labelled_dogs(self._dogs, self._sheet, colours)
        inputs = (source, "variants"), (source, "dogs"), (phenotypes, "phenotypes")
        *self._genotype_version, self._sheet_version = run_concurrently(
            spark, *(partial(table_version, spark, *table) for table in inputs)
        )

    def filter_variants(
        self, min_maf: float, min_hwe_p: float, ld_rule: LinkageRule
    ) -> Run:
        def apply_hard_filters(run: Run) -> None:
            write_hard_filtered(run, self._variants, self._dogs, min_maf)

        def apply_analysis_filters(run: Run) -> None:
            passing_snps = filter_qc_passing_snps(
                read_table(self._spark, hard_qc.path, "variants"), min_maf, min_hwe_p
            )
            write_analysis_ready(run, passing_snps, self._dogs, ld_rule)
            run.report(
                "variant_counts",
                hard_qc.reports["variant_counts"] | run.reports["variant_counts"],
            )

        hard_qc = self._stage(
            "hard_filter", [self._genotype_version, min_maf], apply_hard_filters
        )
        return self._stage(
            "analysis_ready",
            [hard_qc.fingerprint, min_hwe_p, ld_rule],
            apply_analysis_filters,
        )

    def test_variants(self, qc_run: Run, threshold: float) -> Run:
        def run_gwas(run: Run) -> None:
            write_associations(
                run,
                qc_run.read_table("variants"),
                self._labelled,
                self._colours,
                threshold,
            )

        return self._stage(
            "association",
            [qc_run.fingerprint, self._sheet_version, self._colours, threshold],
            run_gwas,
        )

    def choose_threshold(
        self, qc_run: Run, gwas_run: Run, thresholds: Sequence[float]
    ) -> float:
        """Return the best threshold from the sweep, or the largest one if no model could be trained."""

        def sweep(run: Run) -> None:
            write_sweep(
                run,
                _select_hits(qc_run, gwas_run, max(thresholds)),
                self._labelled,
                self._colours,
                thresholds,
            )

        sweep_run = self._stage(
            "sweep", [gwas_run.fingerprint, list(thresholds), SWEPT], sweep
        )
        return float(sweep_run.reports["winner"].get("threshold", max(thresholds)))

    def build_datasets(self, qc_run: Run, gwas_run: Run, threshold: float) -> Run:
        def build(run: Run) -> None:
            features = self._write_datasets(
                run, _select_hits(qc_run, gwas_run, threshold)
            )
            write_snp_lists(run, features, self._colours)

        return self._stage("datasets", [gwas_run.fingerprint, threshold], build)

    def build_listed_datasets(self, snp_lists: str) -> Run:
        def build(run: Run) -> None:
            matched_variants = listed_variants(self._variants, lines, self._colours)
            self._write_datasets(
                run, matched_variants.withColumn("dosages", pack_dosages("dosages"))
            )

        lines = read_table(self._spark, snp_lists, "snp_list_lines")
        list_version = table_version(self._spark, snp_lists, "snp_list_lines")
        versions = [self._genotype_version, self._sheet_version, list_version]
        return self._stage("datasets", [versions, self._colours], build)

    def compare_models(self, datasets_run: Run) -> DataFrame:
        """Train the classifiers and return their scores per trait and model."""

        def compare(run: Run) -> None:
            cohort = share_cohort(split_dogs(self._labelled), self._colours)
            write_comparison(
                run,
                *predict_dogs(datasets_run.read_table("features"), cohort, COMPARED),
            )

        scores = self._stage(
            "models", [datasets_run.fingerprint, COMPARED], compare
        ).read_table("scores")
        counts = (
            datasets_run.read_table("features")
            .groupBy("trait")
            .agg(count("*").alias("snp_count"))
        )
        return scores.join(counts, "trait").select(
            "trait", "model", "snp_count", "n_test", "accuracy", "f1", "mean_f1"
        )

    def _write_datasets(self, run: Run, features: DataFrame) -> DataFrame:
        run.write_table("features", features)
        saved_features = run.read_table("features")
        write_datasets(run, saved_features, self._dogs, self._sheet, self._colours)
        return saved_features

    def _stage(self, name: str, inputs: list, stage_fn: Callable[[Run], None]) -> Run:
        return run_stage(self._spark, f"{self._output}/{name}", inputs, stage_fn)


def _select_hits(qc_run: Run, gwas_run: Run, threshold: float) -> DataFrame:
    """Return each trait's variants with a p-value below the threshold, joined to their dosages."""
    hits = (
        gwas_run.read_table("tests")
        .filter(col("p") < threshold)
        .select("trait", "variant_no", "snp_id", "p")
    )
    return (
        qc_run.read_table("variants")
        .select("variant_no", "dosages")
        .join(with_join_hint(hits), "variant_no")
    )
