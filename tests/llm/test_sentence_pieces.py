"""Tests for SentencePiece encoding and decoding against the reference ``sentencepiece`` library."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coatcast.llm import piece_lattice, sentence_pieces
from coatcast.llm.piece_lattice import suffix_array
from coatcast.llm.piece_model import parse_model
from coatcast.llm.queries import PIECE_MODEL_FILE, piece_ids
from coatcast.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from coatcast.llm.tokenizing import read_vocabulary_file
from tests.llm.corpora import make_edge_case_documents, sort_rows, collect_sorted_tuples
from tests.support import read_rows


def with_model_type(model_type: int) -> bytes:
    """Return the model with a trainer spec appended to override its type (1 = unigram, 2 = BPE, 4 = character)."""
    return read_vocabulary_file(PIECE_MODEL_FILE) + bytes([0x12, 2, 0x18, model_type])


def encode_piece_fields(entries: list[tuple[str, float, int]]) -> bytes:
    """Serialise (piece, score, type) entries as the protobuf fields of a model file."""
    fields = [
        bytes([10, len(text.encode())])
        + text.encode()
        + b"\x15"
        + np.float32(score).tobytes()
        + bytes([24, kind])
        for text, score, kind in entries
    ]
    return b"".join(bytes([10, len(field)]) + field for field in fields)


@pytest.fixture(scope="module", params=[2, 1], ids=["bpe", "unigram"])
def both(request) -> tuple[PieceEncoder, SentencePieceProcessor, bool]:
    model = with_model_type(request.param)
    return (
        PieceEncoder(model),
        SentencePieceProcessor(model_proto=model),
        request.param == 2,
    )


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary_file(PIECE_MODEL_FILE))


@given(
    st.lists(st.sampled_from([0, 1, 2, 0x10FFFF]), min_size=1, max_size=200),
    st.integers(1, 40),
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    order = suffix_array(np.array(symbols), depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    assert (prefixes := [symbols[start : start + depth] for start in order]) == sorted(
        prefixes
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(max_size=30) | st.text("ab e.-=\n\0▁ß😀", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_library_on_arbitrary_text(both, texts):
    encoder, library, is_bpe = both
    ids = encoder.encode(pa.array(texts))
    expected = library.encode(texts)
    assert encoder.decoder.decode(ids).cast(pa.large_string()).to_pylist() == [
        library.decode(seq) for seq in expected
    ]
    if is_bpe:
        assert ids.to_pylist() == expected
    else:
        # The library sums scores in single precision, so it may miss the best path when scores are nearly tied.
        for actual_ids, expected_ids in zip(ids.to_pylist(), expected):
            assert sum(map(library.get_score, actual_ids)) >= sum(
                map(library.get_score, expected_ids)
            )


def test_bpe_merges_match_library_on_concatenated_pieces_and_long_runs(library):
    rng = random.Random(3)
    pieces = parse_model(with_model_type(2)).pieces[259:]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(3000)]
    texts += [
        pattern * length + "x"
        for pattern in (" ", "-", "=", "a", "ab", ". ")
        for length in range(70)
    ]
    assert PieceEncoder(with_model_type(2)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_long_texts_without_spaces_are_indexed_in_bounded_chunks(library, monkeypatch):
    rng, sizes = random.Random(5), []
    texts = [
        base64.b64encode(rng.randbytes(30_000)).decode(),
        "".join(rng.choices("中文字漢😀の", k=20_000)),
    ]
    monkeypatch.setattr(sentence_pieces, "_INDEXED_BYTES", 1000)
    monkeypatch.setattr(
        piece_lattice,
        "suffix_array",
        lambda *args: sizes.append(len(args[0])) or suffix_array(*args),
    )
    assert PieceEncoder(with_model_type(2)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)
    assert max(sizes) < 1100


def test_user_defined_pieces_are_not_split_and_match_library():
    symbols = encode_piece_fields(
        [(piece, 0, 4) for piece in ("<a>", "<a><b>", "b><", "qzq", "\n\n")]
    )
    rng = random.Random(6)
    parts = ["<a>", "<b>", "<a", ">", "qz", "q", "\n", " ", "the", "ing"]
    model = with_model_type(2) + symbols
    texts = [
        "<a",
        ">",
        *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)),
    ]
    ids = (encoder := PieceEncoder(model)).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)
    assert encoder.decoder.decode(ids).cast(pa.large_string()).to_pylist() == texts
    with pytest.raises(ValueError, match="BPE models only"):
        PieceEncoder(with_model_type(1) + symbols)


@pytest.mark.parametrize("indexed_bytes", [1 << 17, 5])
def test_unigram_model_without_byte_fallback_matches_library(
    monkeypatch, indexed_bytes
):
    monkeypatch.setattr(sentence_pieces, "_INDEXED_BYTES", indexed_bytes)
    # Synthetic vocabulary with many tied scores.
    entries = [
        ("<unk>", 0, 2),
        ("▁", -2, 1),
        ("a", -2, 1),
        ("b", -3, 1),
        ("ab", -5, 1),
        ("ba", -4, 1),
        ("▁a", -4, 1),
    ]
    entries += [("aaa", -6, 1), ("b▁b", -5, 1), ("ac", -3, 1)]
    model = encode_piece_fields(entries)
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaabb cé", k=rng.randrange(25))) for _ in range(500)]
    encoder = PieceEncoder(model)
    library = SentencePieceProcessor(model_proto=model)
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceEncoder(with_model_type(4))


def test_encodes_and_decodes_edge_case_documents(docs, library):
    encoded_df = encode_pieces(docs, PIECE_MODEL_FILE)
    texts = [(row[0], row[1] or "") for row in make_edge_case_documents()]
    expected = [
        (doc_id, ids := library.encode(text), len(ids), "▁" not in text)
        for doc_id, text in texts
    ]
    assert collect_sorted_tuples(
        encoded_df, "doc_id", "ids", "n_tokens", "round_trip"
    ) == sort_rows(expected)
    decoded = collect_sorted_tuples(
        decode_pieces(encoded_df, PIECE_MODEL_FILE), "doc_id", "text"
    )
    assert decoded == sort_rows(
        (doc_id, text.replace("▁", " ")) for doc_id, text in texts
    )


def test_decode_handles_edge_case_ids_and_empty_input(spark, no_docs, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a b"), 2],
        [None, -1, 32_000],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(enumerate(id_lists), "no int, ids array<int>"),
        PIECE_MODEL_FILE,
    )
    assert collect_sorted_tuples(decoded_df, "no", "text") == list(
        enumerate(["", "", "a b", " ⁇ " * 3, "�"])
    )
    assert (
        decode_pieces(
            encode_pieces(no_docs, PIECE_MODEL_FILE), PIECE_MODEL_FILE
        ).collect()
        == []
    )


def test_report_matches_library_on_full_table(spark, data_folder, library):
    rows = read_rows(data_folder / "sf0.01", "documents")
    expected = [
        (row["doc_id"], len(ids := library.encode(row["text"])), ids, True)
        for row in rows
    ]
    assert collect_sorted_tuples(
        piece_ids(spark, str(data_folder / "sf0.01"))
    ) == sort_rows(expected)
