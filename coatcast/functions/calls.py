"""Conversions between a ``dosages`` column and a NumPy matrix of genotype calls.

The column has two formats. The input format is ``array<tinyint>``. The packed format is binary: a
header byte with the number of padding slots, then two bits per call. Stages shuffle and store the
packed format, which is a quarter of the size and is copied as one value instead of element by element.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

MISSING = 3

# Approximate limit on the calls decoded at once. Each call needs several bytes of working memory.
_MAX_CALLS_PER_SLICE = 1 << 21

_BYTE_TO_CODES = (
    ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3)
    .astype(np.uint8)
    .view("<u4")
    .ravel()
)


def pack_2bit_codes(codes: np.ndarray, fill_value: int) -> np.ndarray:
    """Pack each row's 2-bit codes four per byte, least significant bits first."""
    row_count, width = codes.shape
    padded = np.full((row_count, width + -width % 4), fill_value, np.uint8)
    padded[:, :width] = codes
    words = padded.view("<u4")
    return (words | words >> 6 | words >> 12 | words >> 18).astype(np.uint8)


def unpack_2bit_codes(packed: np.ndarray) -> np.ndarray:
    """Unpack the output of :func:`pack_2bit_codes`, including its padding."""
    return _BYTE_TO_CODES.take(packed).view(np.uint8)


def to_byte_matrix(values: pa.Array, fill_value: int) -> np.ndarray:
    """Convert binary values to a byte matrix with one row per value, right-padding shorter rows."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return _pad_to_matrix(data, np.diff(offsets), fill_value)


def to_binary_array(matrix: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Convert each row of a byte matrix to a binary value, truncated to ``lengths`` if given."""
    data, offsets = _flatten_with_offsets(matrix, lengths)
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def decode_dosages(
    dosages: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode either format into a matrix of 0, 1, 2 and ``MISSING``, plus each row's unpadded length."""
    if isinstance(dosages, pa.ChunkedArray):
        dosages = dosages.combine_chunks()
    if pa.types.is_nested(dosages.type):
        lengths = dosages.value_lengths().fill_null(0).to_numpy()
        values = dosages.flatten().fill_null(MISSING).to_numpy().view(np.uint8)
        return _pad_to_matrix(np.minimum(values, MISSING), lengths, MISSING), lengths
    packed = to_byte_matrix(dosages, 0xFF)
    lengths = 4 * (pc.binary_length(dosages).to_numpy() - 1) - packed[:, :1].ravel()
    return unpack_2bit_codes(packed[:, 1:])[:, : lengths.max(initial=0)], lengths


def slice_by_call_count(dosages: pa.Array) -> list[slice]:
    """Split a column in either format into slices that fit the call limit or contain a single row."""
    is_nested = pa.types.is_nested(dosages.type)
    max_length = (
        pc.max(
            pc.list_value_length(dosages) if is_nested else pc.binary_length(dosages)
        ).as_py()
        or 1
    )
    rows_per_slice = max(
        1, _MAX_CALLS_PER_SLICE // (max_length if is_nested else 4 * max_length)
    )
    return [
        slice(start, start + rows_per_slice)
        for start in range(0, len(dosages), rows_per_slice)
    ]


def to_call_matrix(
    dosages: pa.Array | pa.ChunkedArray, slots: np.ndarray | None = None
) -> np.ndarray:
    """Decode a column into a call matrix, optionally selecting ``slots``. Out-of-range slots are ``MISSING``."""
    calls, _ = decode_dosages(dosages)
    if slots is None:
        return calls
    in_bounds = (slots >= 0) & (slots < calls.shape[1])
    if in_bounds.all():
        return calls.take(slots, axis=1)
    selected = np.full((len(calls), len(slots)), MISSING, np.uint8)
    selected[:, in_bounds] = calls[:, slots[in_bounds]]
    return selected


def dosage_array(calls: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode a call matrix as ``array<tinyint>``, with nulls for missing calls."""
    values, offsets = _flatten_with_offsets(calls, lengths)
    validity = pa.py_buffer(np.packbits(values != MISSING, bitorder="little"))
    elements = pa.Array.from_buffers(
        pa.int8(), len(values), [validity, pa.py_buffer(values)]
    )
    return pa.ListArray.from_arrays(offsets, elements)


def packed_array(calls: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode a call matrix in the packed format."""
    lengths = np.full(len(calls), calls.shape[1]) if lengths is None else lengths
    packed = np.column_stack(
        [(-lengths % 4).astype(np.uint8), pack_2bit_codes(calls, MISSING)]
    )
    return to_binary_array(packed, 1 + (lengths + 3) // 4)


def decode_by_dog_count(
    decode: Callable[[pa.Array, int], pa.Array], records: pa.Array, dog_counts: pa.Array
) -> pa.Array:
    """Decode records grouped by dog count, so that small datasets are not padded to the width of the largest."""
    order = (dog_counts := dog_counts.to_numpy()).argsort(stable=True)
    counts, starts = np.unique(dog_counts[order], return_index=True)
    decoded = [
        decode(records.take(rows), count)
        for count, rows in zip(counts.tolist(), np.split(order, starts[1:]))
    ]
    return pa.concat_arrays(decoded).take(order.argsort())


def count_genotypes(calls: np.ndarray) -> np.ndarray:
    """Count the calls with dosage 0, 1 and 2 in each row."""
    counts = [
        np.bitwise_count(np.packbits(calls == dosage, axis=1)) for dosage in range(3)
    ]
    return np.column_stack(
        [popcounts.sum(axis=1, dtype=np.int64) for popcounts in counts]
    )


def impute_with_mode(calls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Impute missing calls with each row's mode, and return the imputed matrix and the modes.

    Ties resolve to the smaller dosage, so an all-missing row is filled with 0.
    """
    modes = count_genotypes(calls).argmax(axis=1).astype(np.uint8)
    return np.where(calls == MISSING, modes[:, None], calls), modes


def pack_dosages(column: Column | str) -> Column:
    """Convert a ``dosages`` column in either format to the packed format."""
    return arrow_udf(_make_sliced_encoder(packed_array), "binary")(column)


def unpack_dosages(column: Column | str) -> Column:
    """Convert a ``dosages`` column in either format to an array of 0, 1, 2 and null."""
    return arrow_udf(_make_sliced_encoder(dosage_array), "array<tinyint>")(column)


def dosages_to_csv(column: Column | str) -> Column:
    """Format a ``dosages`` column as CSV, with a comma before every call and empty fields for missing calls."""
    return arrow_udf(_make_sliced_encoder(_format_calls_as_csv), "string")(column)


def concat_packed_dosages(dosages_col: str, order_by: str) -> Column:
    """Concatenate a group's packed dosages, sorted by ``order_by``. Only the last value may have padding."""
    calls_sql = (
        f"listagg(substring({dosages_col}, 2)) WITHIN GROUP (ORDER BY {order_by})"
    )
    return expr(f"concat(max(substring({dosages_col}, 1, 1)), {calls_sql})")


def _make_sliced_encoder(
    encode: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> Callable:
    """Wrap ``encode`` to run on one decoded slice at a time, since packed batches are much larger once decoded."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for dosages in batches:
            for row_slice in slice_by_call_count(dosages):
                yield encode(*decode_dosages(dosages[row_slice]))

    return encode_batches


def _format_calls_as_csv(calls: np.ndarray, lengths: np.ndarray) -> pa.Array:
    characters = np.stack([np.full_like(calls, ord(",")), calls + ord("0")], axis=2)
    lines = (
        row[:length].tobytes().replace(b"%d" % MISSING, b"")
        for row, length in zip(characters, lengths)
    )
    return pa.array(lines, pa.string())


def _pad_to_matrix(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    width = int(lengths.max(initial=0))
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.full((len(lengths), width), fill_value, np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _flatten_with_offsets(
    matrix: np.ndarray, lengths: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    row_count, width = matrix.shape
    if lengths is None or (lengths == width).all():
        return matrix.ravel(), np.arange(row_count + 1, dtype=np.int32) * width
    return matrix[np.arange(width) < lengths[:, None]], np.append(
        0, lengths.cumsum()
    ).astype(np.int32)
