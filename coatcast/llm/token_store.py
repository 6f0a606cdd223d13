"""Write, read and search a tokenized corpus stored as wavelet matrix files.

The store is a single sequence of token ids: all documents ordered by ``doc_id``, each followed by an
end-of-document token. Texts are range-partitioned by ``doc_id`` in one shuffle, and each task tokenizes
and writes its own range. The ``files`` table lists each file with its start position in the sequence.
Readers only see completed runs.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from coatcast.llm.batches import (
    byte_lengths,
    split_bytes,
    list_lengths,
    lengths_to_offsets,
    iter_text_batches,
)
from coatcast.llm.documents import whole_text
from coatcast.llm.ordering import IdRanges, with_prefix_sums
from coatcast.llm.tokenizing import broadcast_encoder
from coatcast.llm.wavelet_matrix import WaveletMatrix, write_matrix
from coatcast.operators.checkpoints import cut
from coatcast.operators.partitioning import skew_aware_join, repartition_for_compute
from coatcast.session import output_folder
from coatcast.sources.binary_files import create_in_task, open_in_task
from coatcast.sources.files import Files
from coatcast.sources.runs import Run, latest_run

# Bytes of text per task, and the token count at which a task rolls over to a new file.
SHARD_BYTES, FILE_TOKENS = 256 << 20, 1 << 22

# Every batch scans the entire word cache, so use larger batches than usual to amortize the cost.
_BATCH_BYTES = 8 << 20

# Bin size for the range join between positions and files.
_CHUNK_SIZE = 1 << 20


def write_token_store(
    docs: DataFrame,
    output: str | None,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    file_tokens: int = FILE_TOKENS,
) -> "TokenStore":
    """Tokenize ``docs`` into a new run under ``output``, which defaults to a folder next to the checkpoints.

    A null or empty text is stored as just ``end_id``. A document never spans files, regardless of length.
    Every row is written, including duplicates; rows with the same id are ordered by text, and null ids
    sort last. Other columns are ignored, and empty input produces a store with no files.
    """
    spark = docs.sparkSession
    output = Files(spark).qualified(output_folder(spark, output))
    encode = broadcast_encoder(spark, tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    shards = IdRanges(texts, "doc_id", octet_length("text"), shard_bytes).sort(
        texts, "text"
    )

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk in iter_text_batches(byte_lengths(batch["text"]), _BATCH_BYTES):
                ids = encode(batch["text"][chunk])
                lengths = list_lengths(ids)
                yield batch["doc_id"][chunk], lengths + 1, np.insert(
                    ids.flatten().to_numpy(), lengths.cumsum(), end_id
                )

    with Run.start(spark, output) as run:
        folder = run.path

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for first in batches:
                shard = first["shard"][0].as_py()
                for file_idx, (doc_index, ids) in enumerate(
                    _group_into_files(tokenize(chain([first], batches)), file_tokens)
                ):
                    name = f"tokens-{shard:07d}-{file_idx:05d}.wm"
                    with create_in_task(f"{folder}/{name}") as file:
                        write_matrix(file, ids, doc_index.serialize().to_pybytes())
                    yield pa.record_batch(
                        {
                            "name": [name],
                            "n_docs": [len(doc_index)],
                            "n_tokens": [len(ids)],
                        }
                    )

        files = cut(
            shards.mapInArrow(
                write_shard, "name string, n_docs bigint, n_tokens bigint"
            )
        )
        run.write_table(
            "files", with_prefix_sums(files, [], ["name"], start=col("n_tokens"))
        )
        run.report("encoding", {"tokenizer": tokenizer_file, "end_id": end_id})
    return TokenStore(spark, output)


class TokenStore:
    """Reader for the latest completed store in a folder. Positions are token offsets from the start of the store."""

    def __init__(self, spark: SparkSession, folder: str):
        if (run := latest_run(spark, Files(spark).qualified(folder))) is None:
            raise FileNotFoundError(f"{folder} holds no finished token store.")
        self.path = run.path
        self.files = run.read_table("files")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(matrix: WaveletMatrix, start: int) -> dict:
            doc_ids, offsets = _read_document_index(matrix)
            ids = split_bytes(matrix.decode().astype("<u4"), 4 * offsets).cast(
                pa.binary()
            )
            return {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }

        return self._per_file(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each ``token``, at a cost of two rank queries per bit plane and file."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(matrix: WaveletMatrix, _: int) -> dict:
            return {
                "token": unique_tokens,
                "n": np.array(
                    [matrix.count(token) for token in unique_tokens.tolist()], np.int64
                ),
            }

        return (
            self._per_file(count_tokens, "token bigint, n bigint")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(matrix: WaveletMatrix, start: int) -> dict:
            (doc_ids, offsets), positions = _read_document_index(
                matrix
            ), matrix.occurrences(token)
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            return {
                "position": start + positions,
                "doc_id": doc_ids.take(doc_idx),
                "offset": positions - offsets[doc_idx],
            }

        return self._per_file(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def access(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, dropping out-of-range positions."""
        folder = self.path
        file_bins = expr(
            f"explode(sequence(start div {_CHUNK_SIZE}, (start + n_tokens - 1) div {_CHUNK_SIZE}))"
        )
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position div {_CHUNK_SIZE} AS stretch"
        ).distinct()
        candidates = skew_aware_join(
            requested,
            self.files.withColumn("stretch", file_bins),
            ["stretch"],
            spread_by="position",
        )

        def lookup_tokens(rows: pa.Table) -> pa.Table:
            global_positions = rows["position"].to_numpy()
            with open_in_task(f"{folder}/{rows['name'][0]}") as file:
                tokens = WaveletMatrix(file).access(
                    global_positions - rows["start"][0].as_py()
                )
            return pa.table({"position": global_positions, "token": tokens})

        matched = candidates.filter("position >= start AND position < start + n_tokens")
        return matched.groupBy("name").applyInArrow(
            lookup_tokens, "position bigint, token bigint"
        )

    def _per_file(
        self, query_fn: Callable[[WaveletMatrix, int], dict], schema: str
    ) -> DataFrame:
        folder = self.path

        def query_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_in_task(f"{folder}/{entry['name']}") as file:
                    yield pa.record_batch(query_fn(WaveletMatrix(file), entry["start"]))

        return repartition_for_compute(self.files, "name").mapInArrow(
            query_files, schema
        )


# Schema of a file's document index, stored as an Arrow record batch in its attachment.
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


def _read_document_index(matrix: WaveletMatrix) -> tuple[pa.Array, np.ndarray]:
    """Return a file's document ids and their token offsets within the file."""
    doc_index = pa.ipc.read_record_batch(
        pa.py_buffer(matrix.attachment()), _DOCUMENT_SCHEMA
    )
    return doc_index["doc_id"], lengths_to_offsets(doc_index["n_tokens"].to_numpy())


def _group_into_files(
    batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], file_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group (document ids, lengths, token ids) into files, each ending with the document that reaches ``file_tokens``."""
    documents, tokens, remaining = [], [], file_tokens
    for doc_ids, lengths, ids in batches:
        while len(lengths):
            n_docs = int(np.searchsorted(lengths.cumsum(), remaining)) + 1
            n_tokens = int(lengths[:n_docs].sum())
            documents.append(
                pa.record_batch(
                    [doc_ids[:n_docs], lengths[:n_docs]], schema=_DOCUMENT_SCHEMA
                )
            )
            tokens.append(ids[:n_tokens])
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[n_tokens:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield pa.concat_batches(documents), np.concatenate(tokens)
                documents, tokens, remaining = [], [], file_tokens
    if documents:
        yield pa.concat_batches(documents), np.concatenate(tokens)
