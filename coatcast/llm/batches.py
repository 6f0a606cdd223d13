"""Helpers for vectorised text processing in size-limited batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

# Maximum bytes of text per batch. A longer text gets its own batch and is never split.
BATCH_BYTES = 4 << 20

# Fixed overhead per row, so that a batch of empty texts is also bounded.
ROW_BYTES = 64


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls ``batch_fn`` on size-limited batches and expects one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_batches(byte_lengths(texts), batch_bytes):
                yield batch_fn(texts[row_slice])

    return arrow_udf(process_batches, return_type)


def iter_text_batches(
    sizes: np.ndarray, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield size-limited slices for rows of the given byte sizes, releasing unused memory after each batch.

    Python workers are reused across tasks and would otherwise retain their peak memory through later stages.
    """
    for row_slice in slice_by_size(sizes + ROW_BYTES, batch_bytes):
        yield row_slice
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def cache_per_worker[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain, fixed-size ``data`` and return a getter that caches ``build(data)`` in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_size`` or contain a single item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists_by_offsets(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(
        lengths_to_offsets(list_lengths(lists))[offsets], lists.flatten()
    )


def flatten_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at ``offsets`` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points of all texts, and each text's offset into it."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts), "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(list_lengths(word_lists))
    non_empty = byte_lengths(words) > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
