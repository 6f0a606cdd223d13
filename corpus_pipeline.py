"""Build a training mix of SentencePiece token IDs from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last return rows of ``docs`` with their columns unchanged. See the operators' docstrings for how
nulls, ties and duplicate rows are handled; an empty table passes through every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from coatcast.llm.documents import read_corpus
from coatcast.llm.exact_dedup import drop_exact_duplicates
from coatcast.llm.mixing import mix_sources
from coatcast.llm.quality import keep_good_quality
from coatcast.llm.queries import MIX_CONFIG, PIECE_MODEL_FILE, train_quality_model
from coatcast.llm.sentence_pieces import encode_pieces
from coatcast.llm.simhash import drop_near_duplicates
from coatcast.operators.checkpoints import cut


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``."""
    return keep_good_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the one with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that its source reaches its target share of words."""
    return mix_sources(docs, **MIX_CONFIG)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, token count and a flag for whether the encoding round-trips."""
    return encode_pieces(docs, PIECE_MODEL_FILE).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, storing each result as Parquet alongside the checkpoints."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir), columnar=True)
    return docs
