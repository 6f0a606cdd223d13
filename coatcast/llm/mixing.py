"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source's target is first filled with complete epochs. The remainder is a weighted sample without
replacement (Efraimidis-Spirakis): each document gets an exponentially distributed key divided by its
quality weight, and documents are selected in key order until their cumulative size fills the remainder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coatcast.llm.documents import WORD_PATTERN, row_key, whole_text
from coatcast.llm.ordering import with_prefix_sums
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.partitioning import skew_aware_join
from coatcast.settings import SEED

type Weights = Mapping[str | None, float] | Sequence[float]


def symbol_penalty() -> Column:
    """Return a quality weight that is 1 for plain prose and drops to 0.5 at one run of symbols per 100 bytes."""
    symbol_runs = regexp_count(whole_text(), lit(r"[!#$%&*+<=>@^_|~]+"))
    return 1 / (1 + 100.0 * symbol_runs / (octet_length(whole_text()) + 1))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per document.

    The budget, ``budget_share`` times the total size, is allocated to sources by ``weights``: either a
    mapping, where missing sources get weight 0, or a sequence that is cycled over the sources in code
    point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed by weight. A source deviates from its target by at most half the size of one
    document, including its duplicate rows.

    ``size`` defaults to the word count and ``quality`` to :func:`symbol_penalty`. A null text or size
    counts as 0, and documents with null or non-positive quality are sampled last. Null sources and ids
    are treated as ordinary values. Sampling is deterministic: keys depend on the row and ``seed``, and
    ties go to the smaller id. Duplicate rows are each counted and are sampled together. Other columns
    are ignored, and empty input gives empty output.
    """
    sampling_rows = _prepare_sampling_rows(
        docs, weights, budget_share, max_epochs, _sampling_key(quality, seed), size
    )
    plan = sampling_rows.selectExpr(
        "*", "int(epochs + int(in_rest)) AS copies", "explode(sequence(1, repeats))"
    )
    return plan.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as :func:`plan_mix` specifies.

    Each row's sampling key is recomputed and compared with its source's cutoff to avoid shuffling text.
    """
    sampling_key = _sampling_key(quality, seed)
    sampling_rows = _prepare_sampling_rows(
        docs, weights, budget_share, max_epochs, sampling_key, size
    )
    cutoffs = sampling_rows.groupBy("origin", "epochs").agg(
        expr("max(if(in_rest, struct(draw, key), NULL)) AS last_taken")
    )
    sort_key = struct(sampling_key.alias("draw"), row_key("source").alias("key"))
    keyed_docs = docs.select(
        struct("*").alias("row"), _source_join_key(), sort_key.alias("turn")
    )
    copies = expr(
        "explode(array_repeat(0, int(epochs + if(turn <= last_taken, 1, 0))))"
    )
    return (
        skew_aware_join(keyed_docs, cutoffs, ["origin"], spread_by="turn")
        .select("row", copies)
        .select("row.*")
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to ``source_sizes``, which has one row per ``source`` with its ``source_size``.

    Uses water-filling: repeatedly redistributing the excess converges to ``min(ceiling, level * weight)``
    for a single level. Sources saturate in order of ``ceiling / weight``. Assuming that exactly the sources
    before a given one are saturated gives a lower bound on the level, and the largest such bound is exact.
    """
    weighted, total_size = checkpoint_and_sum(
        _with_weights(cut(source_sizes), weights), col("source_size")
    )
    weighted = weighted.withColumn("ceiling", col("source_size") * float(max_epochs))
    active_sources = weighted.filter("weight > 0").withColumn(
        "full_at", expr("ceiling / weight")
    )
    cumulative = with_prefix_sums(
        active_sources,
        [],
        ["full_at", "source"],
        spent=col("ceiling"),
        gone=col("weight"),
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    candidate_level = try_divide(
        float(budget_share) * total_size - col("spent"), total_weight - col("gone")
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    return weighted.select(
        "source", "source_size", least("ceiling", level * col("weight")).alias("target")
    )


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative ones.")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(source), value)
            for source, value in zip(weights, values)
        )
        return source_sizes.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    indexed = with_prefix_sums(
        source_sizes, [], [asc_nulls_last("source")], place=lit(1)
    )
    return indexed.withColumn(
        "weight", get(lit(values), (col("place") % len(values)).cast("int"))
    ).drop("place")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_key(quality: Column | None, seed: int) -> Column:
    """Return each row's exponentially distributed key divided by its quality weight."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), row_key("source")), 11) + 1
    ) / float(1 << 53)
    weight = greatest(symbol_penalty() if quality is None else quality, lit(0.0))
    return coalesce(try_divide(-log(uniform), weight), lit(float("inf")))


def _prepare_sampling_rows(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: float,
    sampling_key: Column,
    size: Column | None,
) -> DataFrame:
    """Return distinct rows with their count (``repeats``), full ``epochs`` and remainder sample flag (``in_rest``)."""
    size = (
        regexp_count(whole_text(), lit(WORD_PATTERN))
        if size is None
        else coalesce(size, lit(0))
    )
    distinct_docs = docs.groupBy(
        row_key("source").alias("key"), sampling_key.alias("draw")
    ).agg(F.max(size.cast("long")).alias("size"), count("*").alias("repeats"))
    distinct_docs = cut(distinct_docs.select("*", "key.source"), columnar=True)
    combined_size = col("size") * col("repeats")
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum(combined_size).alias("source_size")
    )
    targets = compute_source_targets(
        source_sizes, weights, budget_share, max_epochs
    ).select(_source_join_key(), "source_size", "target")
    cumulative = with_prefix_sums(
        distinct_docs, ["source"], ["draw", "key"], before=combined_size
    ).select("*", _source_join_key())
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_remainder = col("before") + combined_size / 2 < col("target") - epochs * col(
        "source_size"
    )
    return skew_aware_join(
        cumulative, targets, ["origin"], spread_by="key"
    ).withColumns({"epochs": epochs, "in_rest": in_remainder})
