"""SimHash near-duplicate detection: documents match if their fingerprints are within a small Hamming distance.

Fingerprints are deduplicated first, so each distinct fingerprint is indexed once. Edges between
distinct fingerprints come from :mod:`coatcast.llm.gray_index`, which has no false negatives.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from coatcast.llm.batches import (
    slice_by_size,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    make_text_udf,
)
from coatcast.llm.components import connected_components
from coatcast.llm.documents import deduplicate_by_group, row_key, whole_text
from coatcast.llm.gray_index import find_spanning_edges
from coatcast.operators.checkpoints import cut, checkpoint_and_sum
from coatcast.operators.partitioning import skew_aware_join

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 4, 4, 42

# Lookup table from a byte value to its eight bits, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Maximum number of texts whose byte histograms are computed at once.
_MAX_TEXTS_PER_BATCH = 1024


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes, so ties resolve to 0.
    A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(
        partial(fingerprint_texts, shingle_words=shingle_words), "bigint"
    )(text)


def find_simhash_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Texts are hashed in full, without truncation. Null and empty texts have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. ``component_id`` is null only if all ids in
    the connected component are null. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_bits)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "ifnull(keeper, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep one unmodified row with the smallest id per component (see :func:`find_simhash_components`)."""
    return deduplicate_by_group(
        docs,
        _assign_components(docs, shingle_words, max_bits).filter("keeper IS NOT NULL"),
    )


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    buffer = flatten_bytes(
        pc.binary_join_element_wise(
            words, pa.scalar("", words.type), pa.scalar(" ", words.type)
        )
    )
    word_starts = lengths_to_offsets(byte_lengths(words) + 1)
    word_counts = np.diff(word_offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    offsets = lengths_to_offsets(shingle_counts)
    first_word_idx = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], shingle_counts
    )
    starts = word_starts[first_word_idx]
    stops = word_starts[first_word_idx + np.repeat(shingle_sizes, shingle_counts)] - 1
    shingles = map(
        buffer.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(stops))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    fingerprints = np.empty((len(texts), 8), np.uint8)
    for batch in slice_by_size(np.ones(len(texts)), _MAX_TEXTS_PER_BATCH):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        bin_offsets = 256 * offsets_to_parent_indices(batch_offsets)
        for byte_idx, values in enumerate(
            hashes[batch_offsets[0] : batch_offsets[-1]].view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                bin_offsets + values, minlength=256 * (len(batch_offsets) - 1)
            ).reshape(-1, 256)
            majority = 2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts[batch, None]
            fingerprints[batch, byte_idx] = np.packbits(majority, bitorder="little")
    return pa.array(fingerprints.view("<i8").ravel())


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper`` (its component's smallest key, null for singletons)."""
    hashed = docs.select(
        row_key().alias("key"),
        simhash(whole_text(), shingle_words).alias("fingerprint"),
    )
    hashed = cut(hashed, columnar=True)
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    fingerprints, count = checkpoint_and_sum(fingerprints, columnar=True)
    roots = connected_components(
        find_spanning_edges(fingerprints, count, max_bits)
    ).toDF("fingerprint", "root")
    labeled = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    labeled = cut(labeled, columnar=True)
    components = labeled.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("size").alias("rows")
    )
    canonical = skew_aware_join(
        labeled, components.filter("rows > 1"), ["root"], spread_by="fingerprint"
    )
    return skew_aware_join(
        hashed,
        canonical.select("fingerprint", "keeper"),
        ["fingerprint"],
        spread_by="key",
        how="left",
    )
