"""Token counts from an exact histogram of document lengths.

A single scan tokenizes the corpus and counts the documents of each length. Totals, quantiles and
truncation statistics are then derived from suffix sums over the histogram, without rereading the texts.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, try_divide

from coatcast.llm.batches import list_lengths, make_text_udf
from coatcast.llm.documents import whole_text
from coatcast.llm.ordering import with_prefix_sums
from coatcast.llm.tokenizing import broadcast_encoder
from coatcast.operators.checkpoints import cut
from coatcast.operators.frames import cross_join_params


def compute_length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``.

    - ``n_docs``: number of documents of that length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for that length or longer.
    - ``quantile``: fraction of documents of that length or shorter.
    - ``truncated_total``: tokens remaining if every document is truncated to that length.
    - ``total_docs``, ``total_tokens``: corpus totals.

    Texts are tokenized in full, without special tokens; a null text has length 0. Every row is
    counted, including duplicates. Only ``text`` is read, and empty input returns no rows.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)
    count_tokens = make_text_udf(
        lambda texts: pa.array(list_lengths(encode(texts))), "bigint"
    )
    counts = cut(
        docs.groupBy(count_tokens(whole_text()).alias("n_tokens")).agg(
            count("*").alias("n_docs")
        )
    )
    bin_tokens = col("n_tokens") * col("n_docs")
    totals = counts.agg(F.sum("n_docs"), F.sum(bin_tokens)).first()
    total_docs, total_tokens = (lit(total or 0).cast("long") for total in totals)
    suffix_sums = with_prefix_sums(
        counts,
        [],
        [desc("n_tokens")],
        longer_docs=col("n_docs"),
        longer_tokens=bin_tokens,
    )
    return suffix_sums.select(
        "n_tokens",
        "n_docs",
        (col("longer_docs") + col("n_docs")).alias("docs_at_least"),
        (col("longer_tokens") + bin_tokens).alias("tokens_at_least"),
        try_divide(total_docs - col("longer_docs"), total_docs).alias("quantile"),
        (total_tokens - expr("longer_tokens - longer_docs * n_tokens")).alias(
            "truncated_total"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` whose cumulative document fraction reaches it."""
    candidates = cross_join_params(
        histogram, share=[float(p) for p in probabilities]
    ).filter("quantile >= share")
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_lost`` and ``tokens_kept`` when truncating to each context length ``limit``."""
    by_limit = cross_join_params(histogram, limit=list(limits)).groupBy("limit")
    totals = by_limit.agg(
        expr("max(if(n_tokens > limit, docs_at_least, 0)) AS docs_cut"),
        expr(
            "max(if(n_tokens > limit, tokens_at_least - limit * docs_at_least, 0)) AS tokens_lost"
        ),
        F.max("total_tokens").alias("total_tokens"),
    )
    return totals.selectExpr(
        "limit", "docs_cut", "tokens_lost", "total_tokens - tokens_lost AS tokens_kept"
    )
