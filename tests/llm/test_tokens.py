"""Tests for token stores and token counts against the reference tokenizer and plain Python lists."""

import io
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coatcast.llm.batches import split_words
from coatcast.llm.queries import TOKENIZER_FILE, stored_token_ids
from coatcast.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from coatcast.llm.token_store import TokenStore, write_token_store
from coatcast.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    CachedWordEncoder,
    load_encoder,
    read_vocabulary_file,
)
from coatcast.llm.wavelet_matrix import WaveletMatrix, write_matrix
from tests.llm.corpora import (
    by_id,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows


def reference_token_ids(
    texts: list[str | None], file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file(file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(file):
    texts = [row[1] or "" for row in make_edge_case_documents()]
    encode = load_encoder(read_vocabulary_file(file))
    for batch in (texts[:35], texts, [""]):
        assert encode(pa.array(batch)).to_pylist() == reference_token_ids(batch, file)


def test_preserves_word_boundaries_when_normalisation_changes_length():
    rng = random.Random(0)
    characters = "aeEİ.1'  \n\xa0\u2000\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u212b"
    texts = ["".join(rng.choices(characters, k=40)) for _ in range(300)]
    assert load_encoder(read_vocabulary_file(TOKENIZER_FILE))(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(texts)


def test_encodes_new_words_when_cache_is_full():
    encoder = CachedWordEncoder(
        lambda words: pa.array(
            [list(word.encode()) for word in words.to_pylist()], TOKEN_IDS_TYPE
        ),
        3000,
    )
    for text in (generate_text(seed, 60) for seed in range(8)):
        assert encoder.encode(*split_words(pa.array([text]))).to_pylist() == [
            list("".join(text.split()).encode())
        ]


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([0, 1, 63, 64, 65, 128, 500]),
    st.sampled_from([1, 2, 5, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_plain_array(length, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=length)
    file = io.BytesIO()
    write_matrix(file, ids, b"attached", block_bits=64)
    matrix = WaveletMatrix(file)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    assert matrix.attachment() == b"attached"
    for token in {*ids[:3].tolist(), -1, 0, vocab_size, 1 << 20}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3, length // 2) == sum(
            ids[length // 3 : length // 2] == token
        )


def test_truncated_or_corrupt_wavelet_matrix_raises():
    write_matrix(file := io.BytesIO(), np.arange(5000))
    content = bytearray(file.getvalue())
    with pytest.raises(ValueError, match="whole"):
        WaveletMatrix(io.BytesIO(content[:-1]))
    # Flip one bit to simulate corruption.
    content[12] ^= 1
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(io.BytesIO(content)).decode()


def test_store_round_trips_and_searches_edge_case_documents(spark, docs, tmp_path):
    rows = sorted(
        make_edge_case_documents(), key=lambda row: (by_id(row), row[1] or "")
    )
    id_lists = [[*ids, 1] for ids in reference_token_ids([row[1] for row in rows])]
    starts = np.cumsum([0, *map(len, id_lists)]).tolist()
    write_token_store(
        docs, str(tmp_path), TOKENIZER_FILE, 1, shard_bytes=9000, file_tokens=1500
    )
    store = TokenStore(spark, str(tmp_path))
    names = [name for (name,) in collect_sorted_tuples(store.files, "name")]
    assert len({name[:14] for name in names}) > 3 and any(
        name.endswith("00001.wm") for name in names
    )
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, id_lists)
    ]
    assert collect_sorted_tuples(store.documents()) == sort_rows(expected)

    sequence = [
        (token, row[0], offset)
        for row, ids in zip(rows, id_lists)
        for offset, token in enumerate(ids)
    ]
    counts = Counter(token for token, _, _ in sequence)
    top_token = counts.most_common(1)[0][0]
    assert collect_sorted_tuples(store.count([1, top_token, 99_999])) == sort_rows(
        (token, counts[token]) for token in (1, top_token, 99_999)
    )
    occurrences = [
        (pos, doc_id, offset)
        for pos, (token, doc_id, offset) in enumerate(sequence)
        if token == top_token
    ]
    assert collect_sorted_tuples(store.occurrences(top_token)) == sort_rows(occurrences)
    positions_df = spark.range(-7, len(sequence) + 50, 7).toDF("position")
    assert collect_sorted_tuples(store.access(positions_df)) == sort_rows(
        (pos, sequence[pos][0]) for pos in range(0, len(sequence), 7)
    )


def test_store_report_matches_reference_on_full_table(spark, data_folder):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_rows(data_folder / "sf0.01", "documents")
    )
    id_arrays = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids([text for _, text in rows])
    ]
    starts = np.cumsum([0, *map(len, id_arrays)]).tolist()
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, id_arrays)
    ]
    assert collect_sorted_tuples(
        stored_token_ids(spark, str(data_folder / "sf0.01"))
    ) == sort_rows(expected)


def test_histogram_statistics_match_raw_lengths(docs, either_plan):
    lengths = sorted(
        map(len, reference_token_ids([row[1] for row in make_edge_case_documents()]))
    )

    def build_expected_row(length: int) -> tuple:
        tail = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / len(lengths)
        retained = sum(min(n, length) for n in lengths)
        return (
            length,
            lengths.count(length),
            len(tail),
            sum(tail),
            cdf,
            retained,
            len(lengths),
            sum(lengths),
        )

    histogram_df = compute_length_histogram(docs, TOKENIZER_FILE)
    assert collect_sorted_tuples(histogram_df) == sort_rows(
        map(build_expected_row, set(lengths))
    )
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, lengths[20], 512, 10**9]
    quantiles = [
        (p, lengths[max(math.ceil(p * len(lengths)), 1) - 1]) for p in probabilities
    ]
    assert collect_sorted_tuples(
        compute_length_quantiles(histogram_df, probabilities)
    ) == sort_rows(quantiles)
    retained = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - retained[limit],
            retained[limit],
        )
        for limit in limits
    ]
    assert collect_sorted_tuples(
        compute_truncation_totals(histogram_df, limits)
    ) == sort_rows(totals)


def test_empty_input_produces_empty_store_and_histogram(spark, no_docs, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    assert (
        write_token_store(no_docs, str(tmp_path), TOKENIZER_FILE, 1)
        .documents()
        .isEmpty()
    )
    assert compute_length_histogram(no_docs, TOKENIZER_FILE).isEmpty()
