"""SentencePiece encoding and decoding of whole corpora, producing the same ids as the reference encoder.

Both run in a single pass without a shuffle. Each batch is normalised and split into words at boundaries no
piece can span. Uncached words are concatenated and segmented together by :mod:`coatcast.llm.piece_lattice`.
"""

import re
from collections.abc import Iterator
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from coatcast.llm.batches import (
    to_list_array,
    slice_by_size,
    byte_lengths,
    to_code_points,
    split_bytes,
    flatten_bytes,
    list_lengths,
    lengths_to_offsets,
    cache_per_worker,
    concat_lists_by_offsets,
    make_text_udf,
)
from coatcast.llm.documents import make_temp_column_name, whole_text
from coatcast.llm.piece_lattice import Lattice
from coatcast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    parse_model,
)
from coatcast.llm.tokenizing import CachedWordEncoder, read_vocabulary_file

# Bytes of words and ids cached per worker, bytes of words per suffix array, and ids per decoding batch.
_MEMO_BYTES = 16 << 20
_INDEXED_BYTES = 1 << 17
_DECODED_IDS = 1 << 17

# An encode/decode round trip uses about 20 times the text size in memory, so batches are smaller than usual.
_BATCH_BYTES = 1 << 20

# Decoded text for the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add each text's token ``ids``, their count ``n_tokens``, and ``round_trip``: whether they decode to the text.

    Texts are encoded in full regardless of length; null and empty texts produce no ids. Out-of-vocabulary
    characters fall back to byte pieces, or to the unknown piece if the model has none. User-defined
    pieces are matched leftmost-longest and never split. The round trip fails if normalisation changes
    the text, or if it contains ``▁``, which decodes to a space. Tie-breaking matches the reference
    encoder. Rows are independent, so duplicate rows and null ids pass through. Existing columns with
    any of the three output names are overwritten, and empty input returns an empty result.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, read_vocabulary_file(model_file), PieceEncoder
    )

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        matches_input = pc.equal(
            get_encoder().decoder.decode(ids), texts.cast(pa.large_binary())
        )
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trip"])

    temp_col = make_temp_column_name()
    encode_udf = make_text_udf(
        encode_and_check, "struct<ids: array<int>, round_trip: boolean>", _BATCH_BYTES
    )
    ids = col(temp_col)["ids"]
    round_trip = col(temp_col)["round_trip"]
    output_cols = {
        "ids": ids,
        "n_tokens": size(ids).cast("long"),
        "round_trip": round_trip,
    }
    return (
        docs.withColumn(temp_col, encode_udf(whole_text()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, overwriting any existing column of that name.

    Null lists, empty lists and control pieces decode to the empty string. Null and out-of-vocabulary ids
    decode as the unknown piece, and byte pieces that form invalid UTF-8 become U+FFFD.
    """
    model_proto = read_vocabulary_file(model_file)
    get_decoder = cache_per_worker(
        rows.sparkSession, model_proto, lambda proto: PieceDecoder(parse_model(proto))
    )

    def decode(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(ids).cast(pa.binary())

    return rows.withColumn(
        "text", make_valid_utf8(arrow_udf(decode, "binary")("ids").cast("string"))
    )


class PieceEncoder:
    def __init__(self, model_proto: bytes):
        model = parse_model(model_proto)
        self.decoder = PieceDecoder(model)
        self._lattice = Lattice(model)
        self._normalise = SentencePieceProcessor(model_proto=model_proto).normalize
        self._unknown = model.ids_of_kind(UNKNOWN)[0]
        self._byte_ids = model.ids_of_kind(BYTE)
        self._has_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in model.pieces
        )
        self._characters = {piece for piece in model.pieces if len(piece) == 1}
        self._neighbours = {
            left + right for piece in model.pieces for left, right in pairwise(piece)
        }
        symbol_ids = model.ids_of_kind(USER_DEFINED).astype(np.int32)
        self._symbols = pa.array(
            [model.pieces[piece_id] for piece_id in symbol_ids], pa.large_string()
        )
        self._symbol_ids = to_list_array(np.arange(len(symbol_ids) + 1), symbol_ids)
        self._memo = CachedWordEncoder(self._encode_words, _MEMO_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            [self._normalise(text) for text in texts.to_pylist()], pa.large_string()
        )
        buffer = flatten_bytes(normalised)
        text_offsets = lengths_to_offsets(byte_lengths(normalised))
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self._has_words:
            marker = SPACE.encode()
            spaces = np.flatnonzero(
                (buffer[:-2] == marker[0])
                & (buffer[1:-1] == marker[1])
                & (buffer[2:] == marker[2])
            )
            is_boundary[spaces[np.diff(spaces, prepend=-1) != len(marker)]] = True
        if len(self._symbols):
            is_boundary[list(self._symbol_bounds(buffer, text_offsets))] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._memo.encode(
            split_bytes(buffer, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _symbol_bounds(
        self, buffer: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[int]:
        """Yield the start and end offsets of user-defined pieces, so that each becomes a separate word."""
        longest_first = sorted(self._symbols.to_pylist(), key=len, reverse=True)
        find_symbols = re.compile(
            "|".join(map(re.escape, longest_first)).encode()
        ).finditer
        for start, stop in pairwise(text_offsets.tolist()):
            for match in find_symbols(buffer.data, start, stop):
                yield from match.span()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        sizes, encoded_batches = byte_lengths(words), []
        for batch in slice_by_size(sizes, _INDEXED_BYTES):
            if sizes[batch.start] <= _INDEXED_BYTES:
                encoded_batches.append(self._encode_together(words[batch]))
            else:
                chunks = [
                    self._encode_together(pa.array([chunk]))
                    for chunk in self._sections(words[batch.start].as_py())
                ]
                encoded_batches.append(
                    concat_lists_by_offsets(
                        pa.concat_arrays(chunks), np.array([0, len(chunks)])
                    )
                )
        ids = pa.concat_arrays(encoded_batches)
        return (
            pc.coalesce(self._symbol_ids.take(pc.index_in(words, self._symbols)), ids)
            if len(self._symbols)
            else ids
        )

    def _sections(self, word: str) -> Iterator[str]:
        """Split a word too long for one suffix array at positions that no piece or run of unknowns can span."""

        def is_unsafe_split(index: int) -> bool:
            may_be_unknown = (
                not len(self._byte_ids) and word[index] not in self._characters
            )
            return may_be_unknown or word[index - 1 : index + 1] in self._neighbours

        start = 0
        while start < len(word):
            stop = next(
                filterfalse(is_unsafe_split, range(start + _INDEXED_BYTES, len(word))),
                len(word),
            )
            yield word[start:stop]
            start = stop

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = to_code_points(words)
        text = np.insert(code_points, offsets[1:], 0)
        separators = offsets[1:] + np.arange(len(words))
        positions, piece_ids = self._lattice.segment(text)
        word_ends = np.searchsorted(positions, separators)
        is_unknown = piece_ids == self._unknown
        counts = np.ones(len(piece_ids), np.intp)
        is_unknown[word_ends], counts[word_ends] = False, 0
        unknown_code_points = text[positions[is_unknown]]
        if len(self._byte_ids):
            counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, "right"
            )
        else:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
        ids = np.repeat(piece_ids, counts)
        if len(self._byte_ids):
            utf8_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, counts)] = self._byte_ids[utf8_bytes]
        return to_list_array(lengths_to_offsets(counts)[np.append(0, word_ends)], ids)


class PieceDecoder:
    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, kind: int, strip_space: bool) -> bytes:
            if kind in (NORMAL, USER_DEFINED):
                return (
                    (piece.removeprefix(SPACE) if strip_space else piece)
                    .replace(SPACE, " ")
                    .encode()
                )
            return (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else _UNKNOWN_TEXT.encode() * (kind == UNKNOWN)
            )

        # Decode each piece twice: for use within a text, and as the first piece, without the added leading space.
        entries = list(zip(model.pieces, model.kinds.tolist()))
        decoded = [
            decode_piece(*entry, strip)
            for strip in (False, model.adds_leading_space)
            for entry in entries
        ]
        self._spellings = pa.array(decoded, pa.large_binary())
        self._visible = model.kinds != CONTROL
        self._unknown = int(model.ids_of_kind(UNKNOWN)[0])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes."""
        decoded_batches = [
            self._spell(ids[batch])
            for batch in slice_by_size(list_lengths(ids), _DECODED_IDS)
        ]
        return pa.chunked_array(decoded_batches, pa.large_binary()).combine_chunks()

    def _spell(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        offsets = lengths_to_offsets(list_lengths(ids))
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._visible)), flat_ids, self._unknown
        ).astype(np.int32)
        visible_indices = np.append(
            np.flatnonzero(self._visible[flat_ids]), len(flat_ids)
        )
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        flat_ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)
        decoded = self._spellings.take(flat_ids)
        return split_bytes(
            flatten_bytes(decoded), lengths_to_offsets(byte_lengths(decoded))[offsets]
        )
