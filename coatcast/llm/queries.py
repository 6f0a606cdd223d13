"""Report queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
)

from coatcast.llm.documents import read_corpus, whole_text
from coatcast.llm.exact_dedup import collapse_spaces, find_exact_duplicates
from coatcast.llm.mixing import plan_mix
from coatcast.llm.personal_data import ENTITY_TYPES
from coatcast.llm.quality import QualityModel, fit_quality_model, score_quality
from coatcast.llm.sanitisation import sanitise
from coatcast.llm.sentence_pieces import encode_pieces
from coatcast.llm.simhash import find_simhash_components
from coatcast.llm.token_counts import compute_length_histogram
from coatcast.llm.token_store import write_token_store
from coatcast.llm.warc import read_warc, write_warc

# Files in $TOKENIZER_DIR, and the end-of-document token id used in token stores.
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 1

# Source weights cycle through 5, 2, 1. The total budget is 1.5 times the corpus, with at most two epochs per source.
MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}


def stored_token_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    store = write_token_store(
        read_corpus(spark, source), output, TOKENIZER_FILE, END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    records = read_warc(spark, write_warc(read_corpus(spark, source, "pages"), output))
    unprefixed_digest = substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return records.select(
        "page_id",
        "payload_bytes",
        unprefixed_digest,
        "record_type",
        "refers_to",
        "file",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word count in the training mix, with its source's size and target."""
    return plan_mix(read_corpus(spark, source), **MIX_CONFIG)


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, with the SHA-256 of its normalised text."""
    digest = sha2(collapse_spaces(whole_text()).cast("binary"), 256)
    return find_exact_duplicates(
        read_corpus(spark, source), carried={"text_sha256": digest}
    )


def piece_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(read_corpus(spark, source), PIECE_MODEL_FILE).select(
        "doc_id", "n_tokens", "ids", "round_trip"
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near-duplicates."""
    components = find_simhash_components(read_corpus(spark, source))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Return the histogram of document token counts, with quantiles and the totals retained at each context limit."""
    return compute_length_histogram(read_corpus(spark, source), TOKENIZER_FILE)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by entity type, and all redaction spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_corpus(spark, source)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_TYPES
        ),
        sha2(format_spans(filter_spans(*ENTITY_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it is in the holdout set."""
    scored = score_quality(
        read_corpus(spark, source), train_quality_model(spark, source)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train a quality model on a directory's ``documents`` and ``labels``, excluding the 20% holdout set."""
    return fit_quality_model(
        read_corpus(spark, source),
        read_corpus(spark, source, "labels").filter(~_is_holdout()),
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
