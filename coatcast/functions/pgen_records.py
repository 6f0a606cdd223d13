"""Vectorised encoding and decoding of hard calls as PGEN variant records.

A record stores either two bits per dog, or baseline calls followed by a difference list (difflist)
of the dogs that deviate from them. The low three bits of the record type select the encoding.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coatcast.functions.calls import (
    to_binary_array,
    to_byte_matrix,
    count_genotypes,
    pack_2bit_codes,
    unpack_2bit_codes,
)

# Encodings: uncompressed, one bit per dog, LD-compressed, and LD-compressed with the alleles swapped.
# From 4 up, every dog has the same baseline call (the encoding minus 4), which is never heterozygous.
_PLAIN = 0
_ONE_BIT = 1
_RELATIVE = 2
_RELATIVE_SWAPPED = 3
_UNIFORM = 4
_UNUSED = 5

# A difflist stores the sample id of every 64th entry in full and delta-encodes the rest.
_DIFFLIST_GROUP_SIZE = 64

# Maximum length of a varint, which holds seven bits per byte.
_MAX_VARINT_BYTES = 5

_REF_ALT_SWAP = np.array([2, 1, 0, 3], np.uint8)


def is_ld_compressed(record_types: np.ndarray) -> np.ndarray:
    """Flag records that are encoded relative to their *base*, the last preceding record without LD compression."""
    return np.isin(record_types & 7, (_RELATIVE, _RELATIVE_SWAPPED))


def encode_records(calls: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Encode each row compactly and return the record types and bytes. A difflist entry costs about ten bits."""
    rows = np.arange(len(calls))
    dog_count = calls.shape[1]
    counts = count_genotypes(calls)
    counts = np.column_stack([counts, dog_count - counts.sum(axis=1)])
    mode, second_mode = np.argsort(-counts, axis=1, stable=True)[:, :2].T
    uniform_cost = 10 * (dog_count - counts[rows, mode])
    one_bit_cost = dog_count + uniform_cost - 10 * counts[rows, second_mode]
    # The format limits a difflist to one eighth of the dogs.
    uniform = (_UNIFORM + mode != _UNUSED) & (
        uniform_cost <= np.minimum(one_bit_cost, 10 * (dog_count // 8))
    )
    one_bit = ~uniform & (one_bit_cost < 2 * dog_count)
    has_difflist = uniform | one_bit
    low, high = np.sort([mode, np.where(uniform, mode, second_mode)], axis=0).astype(
        np.uint8
    )[..., None]
    bits = np.hstack(
        [3 * low + high, np.packbits(calls == high, axis=1, bitorder="little")]
    )
    plain = pack_2bit_codes(calls, 0)
    sections = [
        to_binary_array(plain, plain.shape[1] * ~has_difflist),
        to_binary_array(bits, bits.shape[1] * one_bit),
    ]
    sections += _encode_difflists(
        calls, (calls != low) & (calls != high) & has_difflist[:, None], has_difflist
    )
    return np.where(uniform, _UNIFORM + mode, one_bit), pc.binary_join_element_wise(
        *sections, b""
    )


def decode_records(
    records: pa.StructArray, dog_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode structs of ``kind``, ``record``, ``base_kind`` and ``base`` into a call matrix and a row validity mask."""
    record_types, base_types = (
        records.field(name).to_numpy() for name in ("kind", "base_kind")
    )
    is_ld = is_ld_compressed(record_types)
    base_calls = np.zeros((len(record_types), dog_count), np.uint8)
    valid = ~(is_ld & is_ld_compressed(base_types))
    if is_ld.any():
        base_records = records.field("base").filter(is_ld)
        base_calls[is_ld], base_valid = _decode(
            base_types[is_ld], base_records, base_calls[is_ld]
        )
        valid[is_ld] &= base_valid
    calls, record_valid = _decode(record_types, records.field("record"), base_calls)
    return calls, valid & record_valid


def _decode(
    record_types: np.ndarray, records: pa.Array, calls: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode records into ``calls`` in place. Rows for LD-compressed records must already hold their base calls."""
    encodings = record_types & 7
    dog_count = calls.shape[1]
    sizes = pc.binary_length(records).to_numpy()
    plain_size = (dog_count + 3) // 4
    bits_size = 1 + (dog_count + 7) // 8
    data = np.pad(to_byte_matrix(records, 0), [(0, 0), (0, plain_size + bits_size)])
    plain = encodings == _PLAIN
    one_bit = encodings == _ONE_BIT
    uniform = encodings >= _UNIFORM
    calls[plain] = unpack_2bit_codes(data[plain, :plain_size])[:, :dog_count]
    low, delta = np.divmod(data[one_bit, :1], 4)
    bits = np.unpackbits(
        data[one_bit, 1:bits_size], axis=1, count=dog_count, bitorder="little"
    )
    calls[one_bit], calls[uniform] = (low + delta * bits) & 3, encodings[
        uniform, None
    ] - _UNIFORM

    ends = np.full(len(record_types), plain_size)
    valid = encodings != _UNUSED
    valid[one_bit] = ((delta > 0) & (low + delta < 4)).ravel()
    diff_rows = np.flatnonzero(~plain)
    rows, dogs, codes, ends[diff_rows], diff_valid = _decode_difflists(
        data[diff_rows], bits_size * one_bit[diff_rows], dog_count
    )
    valid[diff_rows] &= diff_valid
    calls[diff_rows[rows], dogs] = codes
    calls[encodings == _RELATIVE_SWAPPED] = _REF_ALT_SWAP[
        calls[encodings == _RELATIVE_SWAPPED]
    ]
    # Higher bits of the record type indicate additional data tracks after the hard calls.
    return calls, valid & np.where(record_types > 7, ends <= sizes, ends == sizes)


def _encode_difflists(
    calls: np.ndarray, diff_mask: np.ndarray, has_difflist: np.ndarray
) -> list[pa.Array]:
    """Encode each row's difflist sections: length, group start ids, group sizes (except the last), codes and deltas."""

    def group_bytes_by_row(data: np.ndarray, row_indices: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(row_indices, np.arange(len(calls) + 1)).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.astype(np.uint8).ravel()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(calls), buffers)

    (rows, dogs), counts, id_width = (
        diff_mask.nonzero(),
        diff_mask.sum(axis=1),
        _sample_id_width(calls.shape[1]),
    )
    _, index = _expand_counts(counts)
    is_first = index % _DIFFLIST_GROUP_SIZE == 0
    deltas, delta_sizes = _encode_varints(np.diff(dogs, prepend=0)[~is_first])
    group_sizes = np.bincount(
        (is_first.cumsum() - 1)[~is_first], delta_sizes, is_first.sum()
    ) - (_DIFFLIST_GROUP_SIZE - 1)
    not_last = index[is_first] + _DIFFLIST_GROUP_SIZE < counts[rows[is_first]]
    codes = np.zeros((len(calls), counts.max(initial=0)), np.uint8)
    codes[rows, index] = calls[rows, dogs]
    lengths, length_sizes = _encode_varints(counts)
    return [
        to_binary_array(lengths, length_sizes * has_difflist),
        group_bytes_by_row(
            dogs[is_first, None] >> 8 * np.arange(id_width),
            rows[is_first].repeat(id_width),
        ),
        group_bytes_by_row(group_sizes[not_last], rows[is_first][not_last]),
        to_binary_array(pack_2bit_codes(codes, 0), (counts + 3) // 4),
        group_bytes_by_row(
            deltas[np.arange(_MAX_VARINT_BYTES) < delta_sizes[:, None]],
            rows[~is_first].repeat(delta_sizes),
        ),
    ]


def _decode_difflists(
    data: np.ndarray, offsets: np.ndarray, dog_count: int
) -> tuple[np.ndarray, ...]:
    """Return the row, dog index and code of every entry in a valid difflist, and each row's end offset and validity."""
    counts, offsets = _decode_varints(data, offsets, np.ones_like(offsets))
    valid = counts <= dog_count
    counts = counts * valid
    id_width = _sample_id_width(dog_count)
    group_counts = -(-counts // _DIFFLIST_GROUP_SIZE)
    size_offsets = offsets + group_counts * id_width
    code_offsets = size_offsets + np.maximum(group_counts - 1, 0)
    ends = code_offsets + (counts + 3) // 4

    rows, index = _expand_counts(counts)
    is_first = index % _DIFFLIST_GROUP_SIZE == 0
    group = index // _DIFFLIST_GROUP_SIZE
    deltas = np.zeros(len(rows), np.int64)
    entry_ends = ends[rows]
    deltas[~is_first], entry_ends[~is_first] = _decode_varints(
        data, ends, counts - group_counts
    )
    id_offsets = (offsets[rows] + group * id_width)[is_first]
    deltas[is_first] = sum(
        _gather_bytes(data, rows[is_first], id_offsets + byte) << 8 * byte
        for byte in range(id_width)
    )
    prefix_sums = deltas.cumsum()
    group_start = np.arange(len(rows)) - index % _DIFFLIST_GROUP_SIZE
    dogs = prefix_sums - prefix_sums[group_start] + deltas[group_start]
    codes = (
        _gather_bytes(data, rows, code_offsets[rows] + index // 4) >> 2 * (index % 4)
        & 3
    )

    invalid = (dogs >= dog_count) | (index > 0) & (np.diff(dogs, prepend=0) <= 0)
    boundaries = np.flatnonzero(is_first & (index > 0))
    prev_group_offsets = entry_ends[
        boundaries - _DIFFLIST_GROUP_SIZE - (group[boundaries] > 1)
    ]
    declared_sizes = (
        _gather_bytes(
            data,
            rows[boundaries],
            size_offsets[rows[boundaries]] + group[boundaries] - 1,
        )
        + _DIFFLIST_GROUP_SIZE
        - 1
    )
    invalid[boundaries] |= (
        entry_ends[boundaries - 1] - prev_group_offsets != declared_sizes
    )
    valid[rows[invalid]] = False
    np.maximum.at(ends, rows, entry_ends)
    return rows[keep := valid[rows]], dogs[keep], codes[keep], ends, valid


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row entry counts into each entry's row index and position within that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (counts.cumsum() - counts)[rows]


def _sample_id_width(dog_count: int) -> int:
    return max(1, (dog_count.bit_length() + 7) // 8)


def _gather_bytes(
    data: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Read the bytes at ``offsets``, clamping out-of-range offsets from corrupt records to the last padding byte."""
    return data[rows, np.minimum(offsets, data.shape[1] - 1)].astype(np.int64)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints and return a padded byte matrix and the encoded lengths."""
    shifted = values[:, None] >> 7 * np.arange(_MAX_VARINT_BYTES)
    return (shifted & 127 | 128 * (shifted > 127)).astype(np.uint8), 1 + (
        shifted > 127
    ).sum(axis=1)


def _decode_varints(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``counts`` varints per row, starting at ``offsets``, and return the values and their end offsets."""
    (rows, index), width = _expand_counts(counts), data.shape[1]
    terminators = np.append(np.flatnonzero(data < 128), data.size)
    first_terminator = np.searchsorted(
        terminators, np.arange(len(data)) * width + offsets
    )
    ends = (
        terminators.take(first_terminator[rows] + index, mode="clip") + 1 - rows * width
    )
    starts = np.where(index > 0, np.roll(ends, 1), offsets[rows])
    values = np.zeros(len(rows), np.int64)
    for byte in range(min(_MAX_VARINT_BYTES, (ends - starts).max(initial=0))):
        values |= (_gather_bytes(data, rows, starts + byte) & 127) * (
            starts + byte < ends
        ) << 7 * byte
    return values, ends
