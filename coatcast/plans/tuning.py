"""Evaluate SNP selection strategies by model performance on held-out sequenced dogs."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, lit, rank

from coatcast.models.cases import measure_variants
from coatcast.models.classifiers import CLASSIFIERS, SWEPT
from coatcast.models.evaluation import score_predictions, with_mean_f1
from coatcast.models.preparation import split_dogs
from coatcast.models.training import predict_dogs
from coatcast.models.wide import predict_condensed
from coatcast.operators.association import compute_dosage_counts, logistic_association
from coatcast.operators.checkpoints import collect_records, cut
from coatcast.operators.cohort import (
    Cohort,
    list_traits,
    get_labelled_dogs,
    share_cohort,
    get_sheet_columns,
)
from coatcast.operators.frames import cross_join_params, union_all
from coatcast.operators.hits import named_variants
from coatcast.operators.partitioning import with_join_hint
from coatcast.operators.quality import filter_common_snps
from coatcast.operators.reshape import cut_packed
from coatcast.operators.scores import SCORES, with_consensus, with_scores
from coatcast.session import run_concurrently
from coatcast.settings import (
    COLOURS,
    COMPOSITES,
    P_THRESHOLD,
    SWEEP_THRESHOLDS,
    TOP_SHARE,
)
from coatcast.sources.results import (
    colours_without_results,
    validate_result_lines,
    get_study_hits,
)
from coatcast.sources.runs import Run
from coatcast.sources.snp_lists import listed_variants, write_snp_lists
from coatcast.sources.tables import read_table, read_tables

_BEST_MODEL_TYPES = {"threshold": "double", "model": "string", "mean_f1": "double"}


def threshold_sweep_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    results: str | None = None,
    colours: Sequence[str] | None = COLOURS,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Find the p-value threshold and classifier that best predict the colours, using existing association results.

    Writes and returns all scores, writes the best model per threshold, and reports the best overall
    combination and any skipped cases. If ``colours`` is None, uses all non-composite traits in the phenotype sheet.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    sheet = read_table(spark, phenotypes or source, "phenotypes")
    colours = list_traits(sheet) if colours is None else colours
    labelled_dogs = get_labelled_dogs(dogs, sheet, colours)
    assoc_results = read_table(spark, results or source, "assoc_results")
    hits = named_variants(
        variants, get_study_hits(assoc_results, max(thresholds), colours)
    )
    with Run.start(spark, output) as run:
        run.report(
            "colours_without_results", colours_without_results(assoc_results, colours)
        )
        write_sweep(run, hits, labelled_dogs, colours, thresholds)
    return run.read_table("scores")


def result_files_to_lists_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    results: str | None = None,
    exclude: Sequence[str] = COMPOSITES,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    list_prefix: str = "",
) -> DataFrame:
    """Find the best p-value threshold from raw result files and use it to write a SNP list per trait in the sheet.

    Writes and reports as :func:`threshold_sweep_job` does, and reports traits without a usable result
    file, whose lists are left empty. Returns the SNP ids below the largest threshold, with the best
    threshold and model and a ``listed`` flag. The result is empty if no model can be trained.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    sheet = read_table(spark, phenotypes or source, "phenotypes")
    traits = list_traits(sheet, exclude)
    validated_lines = validate_result_lines(
        read_table(spark, results or source, "result_lines")
    )
    assoc_results = cut(
        validated_lines.filter("reason IS NULL").select(
            "file_path", "snp_id", "p_text"
        ),
        columnar=True,
    )
    hits = cut(get_study_hits(assoc_results, max(thresholds), traits))
    with Run.start(spark, output) as run:
        run.report(
            "traits_without_results", colours_without_results(assoc_results, traits)
        )
        write_sweep(
            run,
            named_variants(variants, hits),
            get_labelled_dogs(dogs, sheet, traits),
            traits,
            thresholds,
        )
        best_model = run.reports["winner"]
        best_cols = [
            lit(best_model.get(name)).cast(dtype).alias(name)
            for name, dtype in _BEST_MODEL_TYPES.items()
        ]
        snps = hits.filter(lit(bool(best_model))).select(
            "*", (col("p") < best_cols[0]).alias("listed"), *best_cols
        )
        run.report(
            "listed_snps",
            write_snp_lists(
                run,
                snps.filter("listed"),
                traits,
                get_sheet_columns(sheet),
                list_prefix,
            ),
        )
    return snps


def write_sweep(
    run: Run,
    hits: DataFrame,
    labelled_dogs: DataFrame,
    colours: Sequence[str],
    thresholds: Sequence[float],
) -> None:
    """Run the sweep for :func:`threshold_sweep_job` and write its outputs, given variants with ``trait`` and ``p``."""
    keys = ["threshold", "trait"]
    candidates, dog_splits = run_concurrently(
        run.spark, partial(cut_packed, hits), partial(split_dogs, labelled_dogs)
    )
    predictions, cases = predict_dogs(
        candidates, share_cohort(dog_splits, colours), SWEPT, thresholds
    )

    scores = score_predictions(predictions, [*keys, "model"])
    features = cross_join_params(candidates, threshold=thresholds).filter(
        "p < threshold"
    )
    snp_counts = features.groupBy(*keys).agg(count("*").alias("snp_count"))
    is_best_model = (
        rank().over(Window.partitionBy("threshold").orderBy(desc("mean_f1"), "model"))
        == 1
    )
    scores = cut(
        with_mean_f1(scores.join(snp_counts, keys), "threshold", "model").select(
            *keys,
            "model",
            "snp_count",
            "n_test",
            "f1",
            "mean_f1",
            is_best_model.alias("best_for_threshold"),
        )
    )
    best_models = (
        scores.filter("best_for_threshold")
        .select("threshold", "model", "mean_f1")
        .distinct()
    )
    best = max(
        collect_records(best_models, "thresholds"),
        key=lambda r: (r["mean_f1"], r["threshold"]),
        default={},
    )
    is_best_overall = col("best_for_threshold") & (
        col("threshold") == best.get("threshold")
    )
    run_concurrently(
        run.spark,
        partial(
            run.write_table,
            "scores",
            scores.withColumn("best_overall", is_best_overall),
        ),
        partial(
            run.write_text_table,
            "best_per_threshold.tsv",
            best_models.orderBy(desc("threshold")),
        ),
    )

    skip_reasons = dict.fromkeys(product(thresholds, colours), "no_features")
    skip_reasons |= {
        (case.key["threshold"], case.key["trait"]): case.skip_reason for case in cases
    }
    run.report(
        "skipped",
        [
            dict(zip(keys, key), reason=reason)
            for key, reason in skip_reasons.items()
            if reason
        ],
    )
    run.report("winner", best)


def consensus_model_gain(
    spark: SparkSession, source: str, *, top_share: float = TOP_SHARE
) -> DataFrame:
    """Compare logistic models trained on all of a colour's listed SNPs and on their three-score consensus subset."""
    variants, dogs, phenotypes, lines = read_tables(
        spark, source, "variants", "dogs", "phenotypes", "snp_list_lines"
    )
    listed_snps, cohort = run_concurrently(
        spark,
        lambda: cut_packed(listed_variants(variants, lines)),
        lambda: share_cohort(split_dogs(get_labelled_dogs(dogs, phenotypes))),
    )
    scored_snps = with_consensus(
        with_scores(compute_dosage_counts(listed_snps, cohort)), list(SCORES), top_share
    )
    selection_expr = "explode(if(is_consensus, array('listed', 'consensus'), array('listed'))) AS selection"
    selected_snps = with_join_hint(
        scored_snps.selectExpr("trait", "variant_no", selection_expr)
    )
    return _compare_selections(
        listed_snps.join(selected_snps, ["trait", "variant_no"]), selected_snps, cohort
    )


def selection_leakage_gap(
    spark: SparkSession, source: str, *, threshold: float = P_THRESHOLD
) -> DataFrame:
    """Measure data leakage by comparing logistic models on SNPs selected with and without the test dogs."""
    variants, dogs, phenotypes = read_tables(
        spark, source, "variants", "dogs", "phenotypes"
    )
    common_snps, dog_splits = run_concurrently(
        spark,
        partial(cut, filter_common_snps(variants).select("variant_no", "dosages")),
        partial(split_dogs, get_labelled_dogs(dogs, phenotypes)),
    )
    cohorts = {
        "all_dogs": share_cohort(dog_splits),
        "training_dogs": share_cohort(dog_splits.filter("NOT is_test")),
    }
    hits = (
        logistic_association(common_snps, cohort)
        .filter(col("p") < threshold)
        .withColumn("selection", lit(name))
        for name, cohort in cohorts.items()
    )
    selected_snps = with_join_hint(
        union_all(hits).select("trait", "selection", "variant_no")
    )
    return _compare_selections(
        common_snps.join(selected_snps, "variant_no"),
        selected_snps,
        cohorts["all_dogs"],
    )


def _compare_selections(
    features: DataFrame, selected_snps: DataFrame, cohort: Cohort
) -> DataFrame:
    """Fit and score a logistic model per trait and selection. ``selected_snps`` is ``features`` without dosages."""
    keys = ["trait", "selection"]
    cases = measure_variants(selected_snps, cohort, keys)
    predictions = predict_condensed(
        features, cohort, keys, cases, {"logistic": CLASSIFIERS["logistic"]}
    )
    negative_margin = "(1 - 2 * label) * score"
    log_loss = expr(
        f"avg(greatest({negative_margin}, 0) + log1p(exp(-abs(score)))) AS log_loss"
    )
    snp_counts = selected_snps.groupBy(*keys).agg(count("*").alias("snp_count"))
    scores = score_predictions(predictions, keys, log_loss).join(snp_counts, keys)
    return scores.select(*keys, "snp_count", "n_test", "log_loss", "f1")
