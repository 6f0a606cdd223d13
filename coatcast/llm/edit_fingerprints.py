"""Edit-distance fingerprints for near-duplicate detection and clustering.

:mod:`coatcast.llm.edit_walks` computes the fingerprints. Their similarity (``likeness``) is the fraction
of matching samples, which estimates the agreement between two walks. Texts that share an LSH band are
candidates, and are *near-duplicates* if their exact edit distance is also within the :class:`EditTolerance`.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    count,
    explode,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from coatcast.llm.batches import (
    ROW_BYTES,
    to_list_array,
    byte_lengths,
    to_code_points,
    split_bytes,
    offsets_to_parent_indices,
    cache_per_worker,
    iter_text_batches,
    make_text_udf,
)
from coatcast.llm.components import connected_components
from coatcast.llm.documents import whole_text
from coatcast.llm.edit_walks import (
    EmbeddingConfig,
    RandomWalkEmbedder,
    compute_edit_distances,
)
from coatcast.llm.screening import maybe_among
from coatcast.operators.checkpoints import cut
from coatcast.operators.partitioning import skew_aware_join

# Use larger batches than usual, since the cost of each walk step is amortised over the texts in a batch.
_BATCH_BYTES = 16 << 20

# An edit removes and adds at most n n-grams each (n = _GRAM), so it flips at most 2n parity bits. The bits are
# packed into _PARITY_WORDS 64-bit words and used to prune most pairs without reading their texts.
_GRAM = 4
_PARITY_WORDS = 32
_SCATTER = np.uint32(0x85EBCA6B)


class EditTolerance(NamedTuple):
    """Edit distance threshold: ``max_share`` of the longer text's length, capped at ``max_edits`` if given."""

    max_edits: int | None = None
    max_share: float = 0.03

    def distances(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the edit distance of each pair, or -1 where it exceeds the threshold."""
        max_lengths = pc.max_element_wise(
            pc.utf8_length(left), pc.utf8_length(right)
        ).to_numpy()
        return compute_edit_distances(
            left,
            right,
            (self.max_share * max_lengths).astype(int).clip(0, self.max_edits),
        )


def with_edit_fingerprints(
    docs: DataFrame, embedding: EmbeddingConfig = EmbeddingConfig()
) -> DataFrame:
    """Add a binary ``fingerprint`` column computed from each document's full text, regardless of length.

    Identical texts get identical fingerprints, and null or empty texts get all zeros. Rows are processed
    independently, so duplicate rows and null ids pass through. An existing ``fingerprint`` column is
    overwritten, and empty input gives empty output.
    """
    get_embedder = _broadcast_embedder(docs.sparkSession, embedding)
    fingerprint_udf = make_text_udf(
        lambda texts: _samples_to_binary(get_embedder().fingerprints(texts)),
        "binary",
        _BATCH_BYTES,
    )
    return docs.withColumn("fingerprint", fingerprint_udf(whole_text()))


def compare_texts(
    df: DataFrame,
    *text_cols: str,
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tolerance: EditTolerance = EditTolerance(),
) -> DataFrame:
    """Add a ``compared`` array column that compares each of ``text_cols`` with the first.

    Each element holds the text's ``fingerprint``, a similarity from 0 to 1 (``likeness``) and the edit
    distance (``edits``), which is null unless the pair passes both LSH banding and verification.
    Edge cases are handled as in :func:`with_edit_fingerprints`.
    """
    get_embedder = _broadcast_embedder(df.sparkSession, embedding)
    num_cols = len(text_cols)

    def compare_rows(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        samples = get_embedder().fingerprints(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        ref_indices = np.arange(len(texts)) // num_cols * num_cols
        edits = np.full(len(texts), -1, np.int32)
        matches = samples == samples[ref_indices]
        same_text = (
            encoded.indices.to_numpy() == encoded.indices.to_numpy()[ref_indices]
        )
        shares_band = (
            matches.reshape(len(texts), -1, embedding.band_samples)
            .all(axis=2)
            .any(axis=1)
        )
        candidates = np.flatnonzero(shares_band & ~same_text)
        edits[same_text] = 0
        edits[candidates] = tolerance.distances(
            texts.take(ref_indices[candidates]), texts.take(candidates)
        )
        fields = [
            _samples_to_binary(samples),
            matches.mean(axis=1),
            pa.array(edits, mask=edits < 0),
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["fingerprint", "likeness", "edits"]
        )
        return to_list_array(np.arange(0, len(texts) + 1, num_cols), entries)

    def compare_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.flatten() for batch in batches):
            row_sizes = (
                (byte_lengths(texts) + 4 * ROW_BYTES).reshape(-1, num_cols).sum(axis=1)
            )
            for chunk in iter_text_batches(row_sizes, _BATCH_BYTES):
                yield compare_rows(
                    texts[num_cols * chunk.start : num_cols * chunk.stop]
                )

    compare_udf = arrow_udf(
        compare_batches,
        "array<struct<fingerprint: binary, likeness: double, edits: int>>",
    )
    return df.withColumn("compared", compare_udf(array(*map(whole_text, text_cols))))


def cluster_by_edit_distance(
    docs: DataFrame,
    embedding: EmbeddingConfig = EmbeddingConfig(),
    tolerance: EditTolerance = EditTolerance(),
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Clusters are connected components, computed over deduplicated texts. The first pass verifies each text in
    an LSH bucket against the bucket's leader, which resolves a near-duplicate group of any size with one pair
    per text. The second pass compares only texts outside the leader's cluster with their whole bucket, so no
    connection between candidates is missed. ``class_id`` is null only if all ids in the cluster are null.
    Other edge cases are handled as in :func:`with_edit_fingerprints`.
    """
    texts = docs.select(
        "doc_id",
        unhex(sha2(whole_text(), 256)).alias("node"),
        whole_text().alias("text"),
    )
    with_parities = texts.withColumn(
        "parities", make_text_udf(_compute_ngram_parities, "array<bigint>")("text")
    )
    sketches = cut(
        with_edit_fingerprints(with_parities, embedding).withColumn(
            "text", length("text")
        ),
        columnar=True,
    )
    distinct_sketches = sketches.dropDuplicates(["node"]).withColumnRenamed(
        "text", "length"
    )
    members = cut(
        distinct_sketches.select(
            "node", explode(_lsh_band_hashes(embedding)).alias("band")
        ),
        columnar=True,
    )
    buckets = members.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    members = cut(
        skew_aware_join(
            members, buckets.filter("size > 1"), ["band"], spread_by="node"
        ),
        columnar=True,
    )
    node_texts = cut(
        maybe_among(texts.drop("doc_id"), members, "node").dropDuplicates(["node"]),
        columnar=True,
    )

    leader_pairs = members.filter("node != leader").selectExpr(
        "node AS a", "leader AS b"
    )
    components = connected_components(
        _verify_pairs(leader_pairs, node_texts, tolerance)
    )
    member_sketches = members.join(
        distinct_sketches.select("node", "length", "parities"), "node"
    )
    member_roots = _with_root(
        _with_root(member_sketches, components, "node", "root"),
        components,
        "leader",
        "leader_root",
    )
    cross_cluster_pairs = _find_candidate_pairs(
        cut(member_roots, columnar=True), tolerance
    )
    components = connected_components(
        _verify_pairs(cross_cluster_pairs, node_texts, tolerance).union(components)
    )

    doc_roots = cut(
        _with_root(sketches.select("doc_id", "node"), components, "node", "root"),
        columnar=True,
    )
    clusters = doc_roots.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("size")
    )
    assignments = skew_aware_join(
        doc_roots, clusters.filter("size > 1"), ["root"], spread_by="doc_id", how="left"
    )
    return assignments.selectExpr("doc_id", "ifnull(class_id, doc_id) AS class_id")


def _lsh_band_hashes(embedding: EmbeddingConfig) -> Column:
    starts = range(1, embedding.walks * embedding.samples + 1, embedding.band_samples)
    return array(
        *(
            xxhash64(lit(pos), substring("fingerprint", pos, embedding.band_samples))
            for pos in starts
        )
    )


def _find_candidate_pairs(members: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the cross-cluster pairs in each bucket that pass the length and n-gram parity filters."""
    sides = [members.select("band", struct("*").alias(side)) for side in "ab"]
    unmatched = sides[1].filter("b.root != b.leader_root")
    limit_sql = f"({tolerance.max_share}D * greatest(a.length, b.length))"
    if tolerance.max_edits is not None:
        limit_sql = f"least({tolerance.max_edits}, {limit_sql})"
    hamming_sql = " + ".join(
        f"bit_count(a.parities[{word}] ^ b.parities[{word}])"
        for word in range(_PARITY_WORDS)
    )
    pairs = skew_aware_join(sides[0], unmatched, ["band"], spread_by="a.node").filter(
        f"abs(a.length - b.length) <= {limit_sql} AND a.root != b.root AND (a.root = a.leader_root OR a.node < b.node) "
        f"AND {hamming_sql} <= {2 * _GRAM} * {limit_sql}"
    )
    return pairs.selectExpr("a.node AS a", "b.node AS b")


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    pairs = cut(pairs.distinct(), columnar=True)
    for side, other_side in ("ab", "ba"):
        pairs = skew_aware_join(
            pairs, node_texts.toDF(side, f"text_{side}"), [side], spread_by=other_side
        )

    def filter_near_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_batches(
                byte_lengths(batch["text_a"]) + byte_lengths(batch["text_b"])
            ):
                is_near_duplicate = (
                    tolerance.distances(batch["text_a"][chunk], batch["text_b"][chunk])
                    >= 0
                )
                yield batch[chunk].select(["a", "b"]).filter(is_near_duplicate)

    return pairs.mapInArrow(filter_near_duplicates, "a binary, b binary")


def _with_root(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = skew_aware_join(
        df,
        components.toDF(node_col, root_col),
        [node_col],
        spread_by=", ".join(df.columns[:2]),
        how="left",
    )
    return joined.withColumn(root_col, coalesce(root_col, node_col))


def _compute_ngram_parities(texts: pa.Array) -> pa.Array:
    """Return a bitmap per text, where a bit is set if an odd number of character n-grams hash to it."""
    code_points, offsets = to_code_points(texts)
    text_indices = offsets_to_parent_indices(offsets)
    hashes = np.zeros(len(code_points), np.uint32)
    for lag in range(_GRAM):
        hashes = (
            hashes
            ^ np.roll(code_points, lag)
            * (np.arange(len(code_points)) - lag >= offsets[text_indices])
        ) * _SCATTER
    num_bits = 64 * _PARITY_WORDS
    bit_indices, counts = np.unique(
        text_indices * num_bits + (hashes.astype(np.int64) * num_bits >> 32),
        return_counts=True,
    )
    parities = np.zeros(len(texts) * num_bits, bool)
    parities[bit_indices] = counts % 2
    return to_list_array(
        _PARITY_WORDS * np.arange(len(offsets)), np.packbits(parities).view(np.int64)
    )


def _broadcast_embedder(
    spark: SparkSession, embedding: EmbeddingConfig
) -> Callable[[], RandomWalkEmbedder]:
    return cache_per_worker(
        spark,
        tuple(embedding),
        lambda settings: RandomWalkEmbedder(EmbeddingConfig(*settings)),
    )


def _samples_to_binary(samples: np.ndarray) -> pa.Array:
    return split_bytes(
        samples.ravel(), samples.shape[1] * np.arange(len(samples) + 1)
    ).cast(pa.binary())
