"""Transformations for the lab cohort, which has one genotype call per row and owner-reported labels.

The data is heavily skewed towards the control dog. Its calls are first aggregated per marker on the
map side, after which no dog has more rows than the chip has markers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, try_divide

from coatcast.functions.columns import canonical_variant_id, extract_trait_name
from coatcast.limits import GROUP_ROWS
from coatcast.operators.association import LABEL_NAMES
from coatcast.operators.frames import cross_join_params, union_all
from coatcast.operators.partitioning import (
    find_skewed_groups,
    repartition_by_row_count,
    with_join_hint,
    with_shard_count,
)
from coatcast.operators.ranking import latest_per_key, with_rank
from coatcast.settings import COLOURS

CURRENT_CALL_SCHEMA = (
    "dog_id bigint, marker_id bigint, call_id bigint, dosage int, called_at timestamp"
)
CURRENT_ANSWER_SCHEMA = (
    "dog_id bigint, trait string, label int, answer_id bigint, answered_at timestamp"
)


def with_rejection_reason(calls: DataFrame, panel: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, which is null for valid calls. A failed call (null dosage) is valid."""
    markers = with_join_hint(panel.selectExpr("marker_id", "true AS on_panel"))
    reason_expr = """CASE WHEN dog_id IS NULL THEN 'no_dog'
                     WHEN on_panel IS NULL THEN 'unknown_marker'
                     WHEN dosage NOT IN (0, 1, 2) THEN 'bad_dosage' END"""
    return calls.join(markers, "marker_id", "left").selectExpr(
        *calls.columns, f"{reason_expr} AS reason"
    )


def filter_valid_calls(calls: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep calls with a non-null ``dog_id``, a marker on the panel and a dosage of 0, 1, 2 or null."""
    return with_rejection_reason(calls, panel).filter("reason IS NULL").drop("reason")


def current_calls(valid: DataFrame) -> DataFrame:
    """Return the latest call per dog and marker, even if it failed. Ties go to the higher ``call_id``."""
    calls = valid.select("dog_id", "marker_id", "call_id", "dosage", "called_at")
    return latest_per_key(calls, ["dog_id", "marker_id"], ["called_at", "call_id"])


def get_current_calls_by_dog(valid: DataFrame) -> DataFrame:
    """Compute :func:`current_calls` for a full feed, partitioned by dog into partitions of bounded size.

    Most dogs are genotyped once, so sorting their calls before the shuffle would save nothing. Only
    skewed dogs, with too many calls for one task, are deduplicated on the map side.
    """
    skewed_dogs = find_skewed_groups(
        valid, ["dog_id"], GROUP_ROWS.of(valid.sparkSession)
    )
    sharded = with_shard_count(valid, skewed_dogs, ["dog_id"])
    unskewed_calls = current_calls(
        repartition_by_row_count(sharded.filter("shards = 1"), valid.count(), "dog_id")
    )
    return (
        unskewed_calls
        if skewed_dogs is None
        else unskewed_calls.union(current_calls(sharded.filter("shards > 1")))
    )


def colour_answers(answers: DataFrame, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Return answers about ``colours`` that have a ``dog_id``. ``label`` is null unless the answer is 0 or 1."""
    label = expr("if(answer IN (0, 1), answer, NULL) AS label")
    parsed = answers.select(
        "dog_id",
        extract_trait_name("question").alias("trait"),
        label,
        "answer_id",
        "answered_at",
    )
    return parsed.filter(col("dog_id").isNotNull() & col("trait").isin(*colours))


def current_answers(answers: DataFrame) -> DataFrame:
    """Return the latest :func:`colour_answers` row per dog and colour. A null label overrides earlier ones."""
    return latest_per_key(answers, ["dog_id", "trait"], ["answered_at", "answer_id"])


def compute_cohort_dosage_counts(
    calls: DataFrame,
    answers: DataFrame,
    panel: DataFrame,
    colours: Sequence[str] = COLOURS,
) -> DataFrame:
    """Build a label-by-dosage contingency table for every colour and marker from current calls and answers."""
    labels = answers.filter("label IS NOT NULL").select("dog_id", "trait", "label")
    labelled_calls = calls.filter("dosage IS NOT NULL").join(
        labels.hint("merge"), "dog_id"
    )
    marker_trait_grid = cross_join_params(panel.select("marker_id"), trait=colours)
    count_exprs = [
        expr(f"count_if(label = {label} AND dosage = {dosage}) AS {name}_{dosage}")
        for label, name in enumerate(LABEL_NAMES)
        for dosage in range(3)
    ]
    return (
        union_all([labelled_calls, marker_trait_grid])
        .groupBy("trait", "marker_id")
        .agg(*count_exprs)
    )


def index_markers(panel: DataFrame) -> DataFrame:
    """Return each marker's canonical id, its rank by ``marker_id`` (``place``) and the panel size (``group_size``)."""
    markers = panel.select(
        "marker_id", canonical_variant_id().alias("snp_id"), lit(1).alias("panel_no")
    )
    return with_rank(markers, ["panel_no"], ["marker_id"]).drop("panel_no")


def build_marker_features(calls: DataFrame, marker_index: DataFrame) -> DataFrame:
    """Build a ``features`` array of each dog's current dosages in marker order, with nulls for missing calls."""
    indexed_calls = calls.join(
        with_join_hint(marker_index.select("marker_id", "place", "group_size")),
        "marker_id",
    )
    calls_by_dog = indexed_calls.groupBy("dog_id", "group_size").agg(
        expr(
            "sort_array(collect_list(struct(place, tinyint(dosage) AS dosage))) AS found"
        ),
        count("dosage").alias("n_called"),
    )
    gap_size_expr = "int(call.place - if(index = 0, 0, found[index - 1].place) - 1)"
    features_expr = f"""concat(
        flatten(transform(found, (call, index) ->
            array_append(array_repeat(tinyint(NULL), {gap_size_expr}), call.dosage))),
        array_repeat(tinyint(NULL), int(group_size - element_at(found, -1).place)))"""
    return calls_by_dog.selectExpr(
        "dog_id",
        "int(group_size - n_called) AS n_missing",
        f"{features_expr} AS features",
    )


def compute_replicate_concordance(valid: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute, for each marker, how often a dog's replicate calls differ from its most frequent call."""
    dosage_counts_expr = ", ".join(
        f"count_if(dosage = {dosage})" for dosage in range(3)
    )
    replicates = (
        valid.filter("dosage IS NOT NULL")
        .select("call_id", "dog_id", "marker_id", "dosage")
        .distinct()
        .groupBy("dog_id", "marker_id")
        .agg(
            count("*").alias("calls"),
            expr(f"greatest({dosage_counts_expr}) AS agreeing"),
        )
        .filter("calls > 1")
    )
    totals = (
        union_all([replicates, panel.select("marker_id")])
        .groupBy("marker_id")
        .agg(
            count("dog_id").alias("n_dogs"),
            expr("ifnull(sum(calls), 0) AS n_calls"),
            expr("ifnull(sum(calls - agreeing), 0) AS n_discordant"),
        )
    )
    return totals.withColumn("discordance", try_divide("n_discordant", "n_calls"))
