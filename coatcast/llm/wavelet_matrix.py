"""Token shard file format: a wavelet matrix stored in independently compressed blocks.

Bit plane 0 holds the most significant bit of every id. The ids are then stably partitioned on that bit,
zeros first, and plane 1 holds their next bit, and so on. *Rank* (the number of set bits before a position)
maps a position to the next plane, and *select* (the position of the n-th set bit) maps it back.

A file is a sequence of Zstandard frames followed by a trailer. The frames are the blocks of every plane,
then a rank directory (the number of set bits before each block), then an attachment. The trailer holds the
frame offsets, the numbers of ids, planes and bits per block, and the magic bytes. Integers are little-endian.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

from coatcast.llm.batches import lengths_to_offsets

BLOCK_BITS = 1 << 17

_MAGIC_BYTES = b"WAVMAT01"
_TRAILER_FORMAT = "<qqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def write_matrix(
    file: BinaryIO,
    ids: np.ndarray,
    attachment: bytes = b"",
    block_bits: int = BLOCK_BITS,
) -> None:
    """Write non-negative ``ids``. ``block_bits`` is the unit of decompression and must be a multiple of 64."""
    max_id = int(ids.max(initial=1))
    n_planes = max_id.bit_length()
    n_blocks = len(ids) // block_bits + 1
    ids = ids.astype(np.min_scalar_type(max_id))
    compress = zstandard.ZstdCompressor(1, write_checksum=True).compress
    frame_sizes, rank_directory = [], []
    for plane in range(n_planes):
        zero_bit_ids, one_bit_ids = [], []
        for block in np.split(ids, block_bits * np.arange(1, n_blocks)):
            bits = block & (1 << n_planes - 1 - plane) != 0
            frame_sizes.append(
                file.write(compress(np.packbits(bits, bitorder="little").tobytes()))
            )
            zero_bit_ids.append(block.compress(~bits))
            one_bit_ids.append(block.compress(bits))
        rank_directory.append(lengths_to_offsets([len(chunk) for chunk in one_bit_ids]))
        ids = np.concatenate(zero_bit_ids + one_bit_ids)
    frame_sizes += [
        file.write(compress(frame))
        for frame in (np.array(rank_directory, "<i8").tobytes(), attachment)
    ]
    file.write(lengths_to_offsets(frame_sizes).astype("<i8").tobytes())
    file.write(
        struct.pack(_TRAILER_FORMAT, len(ids), n_planes, block_bits, _MAGIC_BYTES)
    )


class WaveletMatrix:
    """Reader for a wavelet matrix in a seekable file. Each query decompresses only the blocks it needs."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_TRAILER_BYTES, 2)
        self.length, self._planes, self._block_bits, magic = struct.unpack(
            _TRAILER_FORMAT, file.read(_TRAILER_BYTES)
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("This is not a whole token shard.")
        self._blocks = self.length // self._block_bits + 1
        offset_bytes = 8 * (self._planes * self._blocks + 3)
        file.seek(-_TRAILER_BYTES - offset_bytes, 2)
        self._offsets = np.frombuffer(file.read(offset_bytes), "<i8").tolist()
        self._ones = np.frombuffer(
            self._frame(self._planes * self._blocks), "<i8"
        ).reshape(self._planes, -1)
        self._zeros = self.length - self._ones[:, -1]

    def attachment(self) -> bytes:
        return self._frame(self._planes * self._blocks + 1)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            rank_before, rank_after = self._rank(
                plane, np.stack([positions, positions + 1])
            )
            ids = 2 * ids + rank_after - rank_before
            positions = np.where(
                rank_after > rank_before,
                self._zeros[plane] + rank_before,
                positions - rank_before,
            )
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        lower, upper = self._descend(
            token, start, self.length if stop is None else stop
        )
        return upper - lower

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.length))
        for plane in reversed(range(self._planes)):
            bit = token >> self._planes - 1 - plane & 1
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's permutation, starting from the last plane."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << self._planes) - 1))
        for plane in reversed(range(self._planes)):
            zero_bit_ids, one_bit_ids = np.split(ids, [self._zeros[plane]])
            one_bit_ids |= 1 << self._planes - 1 - plane
            ids = np.empty_like(ids)
            for block_idx, block in enumerate(
                np.split(ids, self._block_bits * np.arange(1, self._blocks))
            ):
                bits = self._bits(plane, block_idx)[: len(block)]
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                block[zeros], zero_bit_ids = (
                    zero_bit_ids[: len(zeros)],
                    zero_bit_ids[len(zeros) :],
                )
                block[ones], one_bit_ids = (
                    one_bit_ids[: len(ones)],
                    one_bit_ids[len(ones) :],
                )
        return ids

    def _descend(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Map the occurrences of ``token`` in ``[start, stop)`` to their contiguous range after the last plane."""
        if not 0 <= token < 1 << self._planes:
            return 0, 0
        bounds = np.array([start, stop])
        for plane in range(self._planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks
                if token >> self._planes - 1 - plane & 1
                else bounds - ranks
            )
        return int(bounds[0]), int(bounds[1])

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        ranks = np.empty(positions.shape, np.int64)
        for block, mask in _iter_block_masks(positions // self._block_bits):
            words = self._words(plane, block)
            word_idx, bit_idx = np.divmod(positions[mask] % self._block_bits, 64)
            rank_in_word = np.bitwise_count(
                words[word_idx] & (1 << bit_idx.astype(np.uint64)) - 1
            )
            ranks[mask] = (
                self._ones[plane, block]
                + lengths_to_offsets(np.bitwise_count(words))[word_idx]
                + rank_in_word
            )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        block_ranks = (
            self._ones[plane]
            if bit
            else self._block_bits * np.arange(self._blocks + 1) - self._ones[plane]
        )
        positions = np.empty(ranks.shape, np.int64)
        for block, mask in _iter_block_masks(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            local_positions = np.flatnonzero(self._bits(plane, block) == bit)
            positions[mask] = (
                block * self._block_bits
                + local_positions[ranks[mask] - block_ranks[block]]
            )
        return positions

    def _words(self, plane: int, block: int) -> np.ndarray:
        return np.frombuffer(
            self._frame(plane * self._blocks + block).ljust(
                self._block_bits // 8, b"\0"
            ),
            "<u8",
        )

    def _bits(self, plane: int, block: int) -> np.ndarray:
        return np.unpackbits(
            self._words(plane, block).view(np.uint8), bitorder="little"
        ).view(bool)

    def _frame(self, frame_idx: int) -> bytes:
        self._file.seek(self._offsets[frame_idx])
        return zstandard.decompress(
            self._file.read(self._offsets[frame_idx + 1] - self._offsets[frame_idx])
        )


def _iter_block_masks(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((block, blocks == block) for block in np.unique(blocks).tolist())
