"""Streaming jobs for lab genotype calls and owners' answers.

Each job streams the files of a source table, stores its result under ``output`` and returns it.
Rerunning with the same ``output`` resumes from the checkpoint. Late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, ifnull, lit

from coatcast.functions.columns import MICROS_PER_DAY, utc_date
from coatcast.models.linear import compute_marker_effects, score_calls
from coatcast.operators.lab import (
    CURRENT_ANSWER_SCHEMA,
    colour_answers,
    current_answers,
    filter_valid_calls,
    with_rejection_reason,
)
from coatcast.operators.quality import with_frequencies
from coatcast.operators.ranking import latest_per_key
from coatcast.plans.training import logistic_coefficients, read_models
from coatcast.session import output_folder
from coatcast.settings import COLOURS, MIN_MAF
from coatcast.sources.merged_table import MergedTable
from coatcast.sources.runs import latest_run
from coatcast.sources.tables import read_table, stream_table
from coatcast.streaming.revisions import (
    NO_VALUE,
    answers_to_facts,
    calls_to_facts,
    compute_revisions,
)
from coatcast.streaming.runner import (
    sum_by_key,
    deduplicate_stream,
    merge_into,
    run_stream,
)

_EXPLODE_CALLS = "inline(arrays_zip(markers, dosages)) AS (marker_id, dosage)"
_DAILY_SCHEMA = (
    "call_date date, n_valid bigint, n_rejected bigint, n_failed bigint, n_late bigint"
)
_GENOTYPES = {"hom_ref": 0, "het": 1, "hom_alt": 2, "n_failed": NO_VALUE}
_FREQUENCY_SCHEMA = "marker_id bigint, hom_ref bigint, het bigint, hom_alt bigint, n_failed bigint, alt_freq double, passes boolean"
_COUNT_SCHEMA = "trait string, marker_id bigint, label int, dosage int, n_dogs bigint"
_PREDICTION_SCHEMA = "dog_id bigint, chip_id bigint, trait string, n_filled bigint, probability double, batch_no bigint"


def stream_call_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate lab calls, quarantine invalid ones and maintain daily counts.

    Each batch commits ``calls`` and ``quarantine`` together with the counts, so all three stay consistent.
    """

    def count_by_day(batch: DataFrame) -> DataFrame:
        is_late = (
            f"unix_micros(received_at) - unix_micros(called_at) > {MICROS_PER_DAY}"
        )
        return batch.groupBy(utc_date("called_at").alias("call_date")).agg(
            expr("count_if(reason IS NULL) AS n_valid"),
            expr("count(reason) AS n_rejected"),
            expr("count_if(reason IS NULL AND dosage IS NULL) AS n_failed"),
            expr(f"count_if(reason IS NULL AND {is_late}) AS n_late"),
        )

    def split_by_validity(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "calls": batch.filter("reason IS NULL").drop("reason"),
            "quarantine": batch.filter("reason IS NOT NULL"),
        }

    folder = output_folder(spark, output)
    table = MergedTable(
        spark,
        folder,
        _DAILY_SCHEMA,
        lambda df: sum_by_key(df, ["call_date"]),
        summary=True,
    )
    calls = deduplicate_stream(
        stream_table(spark, source, "lab_calls", files_per_batch), "call_id"
    )
    flagged_calls = with_rejection_reason(
        calls, read_table(spark, source, "panel_markers")
    )
    run_stream(
        merge_into(
            flagged_calls, table, count_by_day, split_by_validity, stateful=True
        ),
        folder,
        every,
    )
    return table.read()


def stream_allele_frequencies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_maf: float = MIN_MAF,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each marker's genotype counts and MAF check; a correction retracts the previous call."""

    def compute_count_deltas(batch: DataFrame) -> DataFrame:
        delta_exprs = (
            f"if(dosage = {dosage}, sign, 0) AS {name}"
            for name, dosage in _GENOTYPES.items()
        )
        return batch.selectExpr("sign", _EXPLODE_CALLS).selectExpr(
            "marker_id", *delta_exprs
        )

    def aggregate_frequencies(df: DataFrame) -> DataFrame:
        totals = with_frequencies(
            sum_by_key(df.select("marker_id", *_GENOTYPES), ["marker_id"])
        )
        return totals.withColumn("passes", ifnull(col("maf") >= min_maf, lit(False)))

    folder = output_folder(spark, output)
    table = MergedTable(
        spark, folder, _FREQUENCY_SCHEMA, aggregate_frequencies, summary=True
    )
    facts = calls_to_facts(_read_valid_call_stream(spark, source, files_per_batch))
    run_stream(
        merge_into(
            compute_revisions(facts), table, compute_count_deltas, stateful=True
        ),
        folder,
        every,
    )
    return table.read()


def stream_label_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert labels as owners submit, correct and withdraw their answers."""
    folder = output_folder(spark, output)
    table = MergedTable(spark, folder, CURRENT_ANSWER_SCHEMA, current_answers)
    answers = stream_table(spark, source, "coat_answers", files_per_batch)
    run_stream(merge_into(answers, table, colour_answers), folder, every)
    return table.read()


def stream_trait_dosage_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain label-by-dosage counts for every colour and marker as calls and answers arrive.

    The two streams are joined through per-dog state, so records may arrive in either order with any delay.
    """

    def compute_count_deltas(batch: DataFrame) -> DataFrame:
        return (
            batch.selectExpr(
                "*", "inline(arrays_zip(colours, labels)) AS (colour, label)"
            )
            .withColumn("trait", get(lit(list(COLOURS)), expr("int(colour)")))
            .selectExpr("trait", "label", _EXPLODE_CALLS, "sign AS n_dogs")
            .filter(f"{NO_VALUE} NOT IN (label, dosage)")
        )

    def aggregate_nonzero_counts(df: DataFrame) -> DataFrame:
        return sum_by_key(df, ["trait", "marker_id", "label", "dosage"]).filter(
            "n_dogs != 0"
        )

    folder = output_folder(spark, output)
    table = MergedTable(
        spark, folder, _COUNT_SCHEMA, aggregate_nonzero_counts, summary=True
    )
    calls = calls_to_facts(_read_valid_call_stream(spark, source, files_per_batch))
    answers = answers_to_facts(
        colour_answers(stream_table(spark, source, "coat_answers", files_per_batch))
    )
    run_stream(
        merge_into(
            compute_revisions(calls.union(answers)),
            table,
            compute_count_deltas,
            stateful=True,
        ),
        folder,
        every,
    )
    return table.read()


def stream_colour_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    models: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Predict every trait per dog and chip as calls arrive; late calls update the prediction.

    ``models`` is the output folder of ``logistic_coefficients``. If omitted, models are trained and saved
    on the first run, then reused so that all predictions come from the same models.
    """
    folder = output_folder(spark, output)
    sample_keys = ["dog_id", "chip_id"]
    if models is None and latest_run(spark, f"{folder}/models") is None:
        logistic_coefficients(spark, source, f"{folder}/models")
    saved_models = read_models(spark, models or f"{folder}/models")
    effects = compute_marker_effects(
        saved_models, read_table(spark, source, "panel_markers")
    )

    def predict(batch: DataFrame) -> DataFrame:
        calls = batch.filter("sign = 1").selectExpr(*sample_keys, _EXPLODE_CALLS)
        return score_calls(
            calls.withColumn("dosage", expr(f"nullif(dosage, {NO_VALUE})")),
            effects,
            sample_keys,
        )

    def get_latest_predictions(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*sample_keys, "trait"], ["batch_no"])

    table = MergedTable(spark, folder, _PREDICTION_SCHEMA, get_latest_predictions)
    facts = calls_to_facts(
        _read_valid_call_stream(spark, source, files_per_batch), per_chip=True
    )
    run_stream(
        merge_into(compute_revisions(facts), table, predict, stateful=True),
        folder,
        every,
    )
    return table.read().drop("batch_no")


def _read_valid_call_stream(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    calls = stream_table(spark, source, "lab_calls", files_per_batch)
    return filter_valid_calls(calls, read_table(spark, source, "panel_markers"))
