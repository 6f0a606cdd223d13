"""Batch jobs for the lab's feed of individual genotype calls and the owners' answers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coatcast.operators.association import with_logistic_test
from coatcast.operators.lab import (
    CURRENT_CALL_SCHEMA,
    compute_cohort_dosage_counts,
    colour_answers,
    current_answers,
    current_calls,
    get_current_calls_by_dog,
    build_marker_features,
    index_markers,
    compute_replicate_concordance,
    filter_valid_calls,
    with_rejection_reason,
)
from coatcast.session import run_concurrently, output_folder
from coatcast.sources.merged_table import MergedTable, split_into_monthly_loads
from coatcast.sources.runs import Run
from coatcast.sources.tables import read_tables


def lab_cohort_gwas(spark: SparkSession, source: str) -> DataFrame:
    """Test every chip marker against every colour, counting each dog once using its current call and label."""
    calls, answers, panel = _read_current_cohort(spark, source)
    results = with_logistic_test(compute_cohort_dosage_counts(calls, answers, panel))
    return results.select(
        "trait", "marker_id", "obs_ct", "fit", "odds_ratio", "se", "p"
    )


def lab_dataset_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a training dataset per colour from the current calls and answers, plus each marker's feature index."""
    calls, answers, panel = _read_current_cohort(spark, source)
    marker_index = index_markers(panel)
    labelled_features = build_marker_features(calls, marker_index).join(
        answers.hint("merge"), "dog_id"
    )
    rows = labelled_features.select("trait", "dog_id", "label", "n_missing", "features")
    with Run.start(spark, output) as run:
        run_concurrently(
            spark,
            partial(run.write_table, "rows", rows, ["trait"]),
            partial(
                run.write_table,
                "markers",
                marker_index.select("place", "marker_id", "snp_id"),
            ),
        )
    return run.read_table("rows")


def lab_calls_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert lab calls into a table of each dog's current calls, in monthly batches by ``received_at``.

    Each batch is committed atomically, together with the ``quarantine`` of its invalid calls.
    Batches already in ``output`` are skipped, so a restart resumes from the first uncommitted one.
    A month with new rows is reloaded, and its earlier quarantine is overwritten.
    """
    calls, panel = read_tables(spark, source, "lab_calls", "panel_markers")
    table = MergedTable(
        spark, output_folder(spark, output), CURRENT_CALL_SCHEMA, current_calls
    )
    for month, digest, batch in split_into_monthly_loads(
        with_rejection_reason(calls, panel), "received_at"
    ):
        side_tables = {"quarantine": batch.filter("reason IS NOT NULL")}
        table.merge(
            month,
            digest,
            batch.filter("reason IS NULL"),
            side_tables,
            replace_beside=True,
        )
    return table.read()


def repeat_call_concordance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the discordance rate of replicate calls per marker to identify unreliable markers."""
    calls, panel = read_tables(spark, source, "lab_calls", "panel_markers")
    return compute_replicate_concordance(filter_valid_calls(calls, panel), panel)


def _read_current_cohort(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    calls, answers, panel = read_tables(
        spark, source, "lab_calls", "coat_answers", "panel_markers"
    )
    return (
        get_current_calls_by_dog(filter_valid_calls(calls, panel)),
        current_answers(colour_answers(answers)),
        panel,
    )
