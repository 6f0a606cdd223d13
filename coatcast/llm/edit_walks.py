"""Chakraborty-Goldenberg-Koucký (CGK) random walk embedding of edit distance into Hamming distance.

At each step a walk emits the current character. A random bit, shared by all texts for that step
and character, decides whether it advances to the next one. After an edit, the walks over two
texts diverge until they resynchronise, and then match up to the next edit.

A walk's output is about twice as long as its text, so a *fingerprint* keeps a fixed number of
samples from each of several walks. Each sampled step is uniformly distributed over the walk, and
sampling is consistent: two walks sample the same step whenever both are long enough to include it.
"""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coatcast.llm.batches import slice_by_size, to_code_points
from coatcast.settings import SEED

# Size of the shared table of random bits, which exceeds the number of Unicode code points.
_RANDOM_TABLE_SIZE = 1 << 21

# Odd multipliers for hashing code points and steps.
_SCATTER_32 = np.uint32(0x9E3779B1)
_SCATTER_64 = np.uint64(0x9E3779B97F4A7C15)

# Number of candidate steps a sample can jump to as walks get longer; enough for any text that Spark can hold.
_JUMPS = 96

# Characters processed per batch when summing step counts or comparing texts.
_MAX_CHARS_PER_BATCH = 1 << 20

# With this many texts or fewer, a vectorised step is slower than processing each text separately.
_SMALL_BATCH_THRESHOLD = 6


class EmbeddingConfig(NamedTuple):
    """Fingerprint settings: ``walks`` walks of ``samples`` one-byte samples each, in LSH bands of ``band_samples``."""

    walks: int = 4
    samples: int = 64
    band_samples: int = 8
    seed: int = SEED


class RandomWalkEmbedder:
    """Computes fingerprints using shared random tables derived from an :class:`EmbeddingConfig`."""

    def __init__(self, config: EmbeddingConfig):
        if config.samples % config.band_samples:
            raise ValueError("The samples of a walk must divide into whole bands.")
        # RandomState's output is stable across NumPy versions, so stored fingerprints stay comparable.
        rng = np.random.RandomState(config.seed)
        set_bits = np.flatnonzero(
            np.append(rng.randint(2, size=_RANDOM_TABLE_SIZE - 1), 1)
        )
        # For each table position, the number of steps until a walk advances to the next character.
        self._stays = (
            np.repeat(set_bits, np.diff(set_bits, prepend=-1))
            - np.arange(_RANDOM_TABLE_SIZE)
            + 1
        ).astype(np.uint8)
        self._origins = rng.randint(_RANDOM_TABLE_SIZE, size=(config.walks, 1))
        # Each sample uses its last candidate step that falls within the walk, as in jump consistent hashing.
        self._candidates = np.zeros((config.walks, config.samples, _JUMPS), np.int64)
        for jump in range(1, _JUMPS):
            next_steps = (self._candidates[..., jump - 1] + 1) / (
                1 - rng.random_sample(self._candidates.shape[:2])
            )
            self._candidates[..., jump] = np.minimum(next_steps, 2.0**60)

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of fingerprint bytes per text. Empty texts have no steps and get all zeros."""
        chars, offsets = to_code_points(texts)
        step_counts = self._walk(chars := chars * _SCATTER_32, offsets)
        samples = np.zeros((len(texts), *self._candidates.shape[:2]), np.uint8)
        for chunk in slice_by_size(np.diff(offsets) + _JUMPS, _MAX_CHARS_PER_BATCH):
            start = offsets[chunk.start]
            stop = offsets[chunk.stop]
            non_empty = chunk.start + np.flatnonzero(
                np.diff(offsets[chunk.start : chunk.stop + 1])
            )
            for walk, candidates in enumerate(self._candidates):
                step_offsets = np.zeros(stop - start + 1, np.int64)
                np.cumsum(step_counts[walk, start:stop], out=step_offsets[1:])
                walk_starts, walk_ends = (
                    step_offsets[offsets[non_empty] - start],
                    step_offsets[offsets[non_empty + 1] - start],
                )
                steps = np.stack(
                    [
                        jumps[np.searchsorted(jumps, walk_ends - walk_starts) - 1]
                        for jumps in candidates
                    ],
                    axis=1,
                )
                sampled_chars = chars[
                    start
                    + np.searchsorted(
                        step_offsets, walk_starts[:, None] + steps, "right"
                    )
                    - 1
                ]
                samples[non_empty, walk] = (
                    steps.view(np.uint64) << 32 ^ sampled_chars
                ) * _SCATTER_64 >> 56
        return samples.reshape(len(texts), -1)

    def _walk(self, char_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the steps each walk spends on each character, vectorising across texts until few remain."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        positions = offsets[order]
        cursors = np.repeat(self._origins, len(order), axis=1)
        step_counts = np.empty((len(self._origins), len(char_hashes)), np.uint8)
        chars_processed = 0
        for num_active, length in zip(
            range(len(order), _SMALL_BATCH_THRESHOLD, -1), lengths[order[::-1]].tolist()
        ):
            positions = positions[:num_active]
            cursors = cursors[:, :num_active]
            for _ in range(chars_processed, length):
                steps = self._stays.take(
                    (cursors + char_hashes.take(positions)) & _RANDOM_TABLE_SIZE - 1
                )
                step_counts[:, positions] = steps
                cursors += steps
                positions += 1
            chars_processed = length

        table = memoryview(self._stays)
        mask = _RANDOM_TABLE_SIZE - 1
        for start, stop, text_cursors in zip(
            positions, offsets[order[:_SMALL_BATCH_THRESHOLD] + 1], cursors.T.tolist()
        ):
            for walk, cursor in enumerate(text_cursors):
                cursor_values = accumulate(
                    char_hashes[start:stop].data,
                    lambda acc, x: acc + table[acc + x & mask],
                    initial=cursor,
                )
                step_counts[walk, start:stop] = np.diff(
                    np.fromiter(cursor_values, np.int64)
                )
        return step_counts


def compute_edit_distances(
    left: pa.Array, right: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Return the Levenshtein distance of each pair of texts, or -1 where it exceeds the pair's limit.

    For each diagonal, ``frontier`` holds the length of the longest left prefix that can be aligned with the
    current number of edits. Runtime is linear in text length plus a term quadratic in the limit (Ukkonen, 1985).
    """
    (a, a_offsets), (b, b_offsets) = to_code_points(left), to_code_points(right)
    a_lengths = np.diff(a_offsets)
    b_lengths = np.diff(b_offsets)
    distances = np.full(len(left), -1)
    pairs = np.flatnonzero(np.abs(a_lengths - b_lengths) <= limits)
    frontier = np.zeros((len(pairs), 1), np.int64)
    edits = 0
    while len(pairs):
        diagonals = np.arange(-edits, edits + 1)
        a_len = a_lengths[pairs, None]
        b_len = b_lengths[pairs, None]
        in_bounds = (-a_len <= diagonals) & (diagonals <= b_len)
        ends = np.minimum(a_len, b_len - diagonals)
        frontier = np.minimum(frontier, ends)
        a_starts = a_offsets[pairs, None] + frontier
        b_starts = b_offsets[pairs, None] + frontier + diagonals
        frontier += _common_prefix_lengths(
            a,
            b,
            a_starts.ravel(),
            b_starts.ravel(),
            (in_bounds * (ends - frontier)).ravel(),
        ).reshape(frontier.shape)
        aligned = ((frontier == a_len) & (diagonals == b_len - a_len)).any(axis=1)
        distances[pairs[aligned]], active = edits, ~aligned & (edits < limits[pairs])
        padded = np.pad(
            np.where(in_bounds, frontier, -2)[active],
            [(0, 0), (2, 2)],
            constant_values=-2,
        )
        frontier = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )
        pairs, edits = pairs[active], edits + 1
    return distances


def _common_prefix_lengths(
    a: np.ndarray,
    b: np.ndarray,
    a_starts: np.ndarray,
    b_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of ``a`` and ``b`` from each pair of positions, capped at ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    window_size = 1
    while len(active):
        offsets = lengths[active, None] + np.arange(window_size)
        matches = a.take(a_starts[active, None] + offsets, mode="clip") == b.take(
            b_starts[active, None] + offsets, mode="clip"
        )
        num_matched = np.pad(
            matches & (offsets < max_lengths[active, None]), [(0, 0), (0, 1)]
        ).argmin(axis=1)
        lengths[active] += num_matched
        active = active[num_matched == window_size]
        window_size = min(
            4 * window_size, 1 + _MAX_CHARS_PER_BATCH // (1 + len(active))
        )
    return lengths
