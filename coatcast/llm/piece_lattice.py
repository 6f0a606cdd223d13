"""Segment concatenated text by building a piece lattice from a suffix array and selecting a path by edge relaxation.

Each occurrence of a piece is an *edge* from its start position to its exclusive end position. Edges are
relaxed in order of end position, so each position stores the last piece of the best path that reaches it.
Unigram models maximise the total score. Under BPE, a piece sequence is the encoding of its text if and only if
every adjacent pair is the encoding of its own text, so at most one valid edge reaches each position.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from coatcast.llm.batches import lengths_to_offsets
from coatcast.llm.piece_model import NORMAL, UNKNOWN, PieceModel

# Sentinel that precedes the first piece of a path. Tables indexed by piece reserve their last row for it.
START = -1

# Penalty subtracted from a unigram model's lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10

# Number of index bits in the hash table that caches merge checks for pairs of pieces.
_MERGE_CACHE_BITS = 21

# Source nodes, target nodes and piece ids for a batch of edges.
type Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted on their first ``depth`` symbols by iterative ranking."""
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    prefix_length = 1
    order = None
    while order is None or prefix_length < depth:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(text), np.int64)
        num_parts = min(63 // rank_bits, -(-depth // prefix_length))
        for part in range(num_parts):
            keys <<= rank_bits
            shifted_ranks = ranks[part * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * num_parts
        if prefix_length < depth:
            ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return order


class Lattice:
    """Segments code point arrays into a model's pieces. Zero is a separator that no piece can span."""

    def __init__(self, model: PieceModel):
        self._rule = BpeMergeRule(model) if model.is_bpe else UnigramRule(model)
        self._unknown, self._ids = model.ids_of_kind(UNKNOWN)[
            0
        ], self._rule.usable.astype(np.int32)
        pieces = [model.pieces[piece_id] for piece_id in self._ids]
        self._lengths = np.ones(len(model.pieces), np.int32)
        self._lengths[self._ids] = [len(piece) for piece in pieces]
        self._depth = int(self._lengths.max())
        # Suffixes that start with a piece sort between that piece and the piece padded with the maximum code point.
        self._lowest = np.array(pieces, f"<U{self._depth}")
        self._highest = np.array(
            [piece.ljust(self._depth, "\U0010ffff") for piece in pieces],
            self._lowest.dtype,
        )

    def segment(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the pieces in ``text``. Out-of-vocabulary characters get the unknown id."""
        starts, piece_ids = self._edges(text)
        lengths = self._lengths[piece_ids]
        # Split the text wherever no edge crosses, giving independent segments that are relaxed together.
        max_ends = np.zeros(len(text), np.int32)
        np.maximum.at(max_ends, starts, starts + lengths)
        is_segment_start = np.append(
            0, np.maximum.accumulate(max_ends)[:-1]
        ) == np.arange(len(text))
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        # Each segment gets its own end node.
        node_ids = (np.arange(len(text)) + segment_ids).astype(np.int32)
        ends = (np.arange(len(text)) - segment_starts[segment_ids]).astype(np.int32)[
            starts
        ] + lengths
        order = np.argsort(ends.astype(np.min_scalar_type(ends.max())), kind="stable")
        sources, piece_ids = node_ids[starts][order], piece_ids[order]
        targets = sources + self._lengths[piece_ids]

        backpointers = np.full(len(text) + len(segment_starts), START, np.int32)
        steps = [
            slice(*bounds) for bounds in pairwise(np.cumsum(np.bincount(ends)).tolist())
        ]
        self._rule.relax(
            backpointers,
            ((sources[step], targets[step], piece_ids[step]) for step in steps),
        )

        best_path = np.full(len(backpointers), START, np.int32)
        nodes = np.append(segment_starts[1:], len(text)) + np.arange(
            len(segment_starts)
        )
        while len(nodes := nodes[backpointers[nodes] != START]):
            last_piece_ids = backpointers[nodes]
            nodes = nodes - self._lengths[last_piece_ids]
            best_path[nodes] = last_piece_ids
        positions = np.flatnonzero(best_path[node_ids] != START)
        return positions, best_path[node_ids[positions]]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffixes = suffix_array(text, self._depth)
        padded = np.pad(text.astype("<u4"), (0, self._depth))
        windows = np.ndarray(
            len(text), self._lowest.dtype, padded, strides=padded.strides
        )
        lower_bounds = np.searchsorted(windows, self._lowest, "left", suffixes)
        counts = (
            np.searchsorted(windows, self._highest, "right", suffixes) - lower_bounds
        )
        match_indices = np.arange(counts.sum()) + np.repeat(
            lower_bounds - lengths_to_offsets(counts)[:-1], counts
        )
        starts = suffixes.astype(np.int32)[match_indices]
        piece_ids = np.repeat(self._ids, counts)
        is_unknown = np.ones(len(text), bool)
        is_unknown[starts[self._lengths[piece_ids] == 1]] = False
        unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(starts, unknown_starts), np.append(
            piece_ids, np.full_like(unknown_starts, self._unknown)
        )


class UnigramRule:
    """Viterbi rule for unigram models: maximise the total score, breaking ties in favour of the longer last piece."""

    def __init__(self, model: PieceModel):
        self.usable = model.ids_of_kind(NORMAL)
        self._scores = np.where(
            model.kinds == NORMAL,
            model.scores,
            model.scores[self.usable].min() - _UNKNOWN_PENALTY,
        )

    def relax(self, backpointers: np.ndarray, edge_batches: Iterable[Edges]) -> None:
        best_scores = np.zeros(len(backpointers))
        best_sources = np.arange(len(backpointers), dtype=np.int32)
        for sources, targets, piece_ids in edge_batches:
            path_scores = best_scores[sources] + self._scores[piece_ids]
            best_scores[targets] = -np.inf
            np.maximum.at(best_scores, targets, path_scores)
            is_best = path_scores == best_scores[targets]
            np.minimum.at(best_sources, targets[is_best], sources[is_best])
            selected = sources == best_sources[targets]
            backpointers[targets[selected]] = piece_ids[selected]


class BpeMergeRule:
    """Rule for BPE models: select an edge if no merge would cross the boundary with the preceding piece.

    Lookup tables store each piece's sequence of merge scores, and its first and last parts before each merge.
    """

    def __init__(self, model: PieceModel):
        vocab = {
            model.pieces[piece_id]: piece_id
            for piece_id in model.ids_of_kind(NORMAL).tolist()
        }
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError(
                "The model has pieces with characters that are no pieces themselves."
            )
        scores = dict(zip(vocab, model.scores[list(vocab.values())].tolist()))
        self._rows = len(model.pieces) + 1
        self._next_score = np.full((self._rows, max(map(len, vocab))), -np.inf)
        self._first_part, self._last_part = np.full(
            (2, *self._next_score.shape), self._rows - 1, np.int64
        )
        usable_ids, merges = [], {self._rows**2: -np.inf}
        for text, piece_id in vocab.items():
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    merges[vocab[text[:split]] * self._rows + vocab[text[split:]]] = (
                        scores[text]
                    )
            parts = list(text)
            for step in range(len(text)):
                self._first_part[piece_id, step], self._last_part[piece_id, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                pair_scores = [
                    scores.get(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                merge_index, self._next_score[piece_id, step] = (
                    pair_scores.index(best_score),
                    best_score,
                )
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            usable_ids += [piece_id] * (len(parts) == 1)
        self.usable = np.array(usable_ids)
        self._merge_keys, self._merge_scores = map(
            np.array, zip(*sorted(merges.items()))
        )
        self._verdicts = np.full(1 << _MERGE_CACHE_BITS, np.iinfo(np.int64).min)

    def relax(self, backpointers: np.ndarray, edge_batches: Iterable[Edges]) -> None:
        for sources, targets, piece_ids in edge_batches:
            keys = backpointers[sources].astype(np.int64) * self._rows + piece_ids
            slots = (
                keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                >> 64 - _MERGE_CACHE_BITS
            ).view(np.int64)
            entries = self._verdicts[slots]
            if len(misses := np.flatnonzero(entries >> 1 != keys)):
                unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
                entries[misses] = (
                    unique_keys << 1
                    | self._stay_apart(*np.divmod(unique_keys, self._rows))
                )[inverse]
                self._verdicts[slots[misses]] = entries[misses]
            selected = np.flatnonzero(entries & 1)
            backpointers[targets[selected]] = piece_ids[selected]

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each adjacent pair's merges by descending score; return True where no merge crosses the boundary."""
        is_separate = np.ones(len(left_ids), bool)
        active_pairs = np.arange(len(left_ids))
        left_step, right_step = np.zeros((2, len(left_ids)), np.intp)
        while len(active_pairs):
            left_index = (left_ids[active_pairs], left_step)
            right_index = (right_ids[active_pairs], right_step)
            keys = (
                self._last_part[left_index] * self._rows + self._first_part[right_index]
            )
            merge_indices = np.searchsorted(self._merge_keys, keys)
            cross_score = np.where(
                self._merge_keys[merge_indices] == keys,
                self._merge_scores[merge_indices],
                -np.inf,
            )
            left_score = self._next_score[left_index]
            right_score = self._next_score[right_index]
            # When scores tie, the leftmost merge is applied first.
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[active_pairs[merged]] = False
            is_active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            active_pairs = active_pairs[is_active]
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
        return is_separate
