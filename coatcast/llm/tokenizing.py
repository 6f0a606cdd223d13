"""Tokenization with the ``tokenizers`` library, using a word cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coatcast.llm.batches import (
    ROW_BYTES,
    to_list_array,
    slice_by_size,
    byte_lengths,
    lengths_to_offsets,
    cache_per_worker,
    concat_lists_by_offsets,
    split_words,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Size of each worker's word cache in bytes, and bytes of text per tokenizer call.
_MEMO_BYTES, _CALL_BYTES = 64 << 20, 16 << 10

type Encoder = Callable[[pa.Array], pa.ListArray]


def read_vocabulary_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Encoder:
    """Return a function that tokenizes texts on executors, without special tokens, truncation or padding."""
    get_encoder = cache_per_worker(
        spark, read_vocabulary_file(tokenizer_file), load_encoder
    )
    return lambda texts: get_encoder()(texts)


def load_encoder(definition: bytes) -> Encoder:
    # Spark allocates one core per task, so stop the library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not splits_on_whitespace(tokenizer):
        return partial(_encode_texts, tokenizer)
    cached_encoder = CachedWordEncoder(partial(_encode_words, tokenizer))
    return lambda texts: cached_encoder.encode(*split_words(texts))


def splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace acts only as a token separator, so that words can be encoded independently."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        content.split() != [content] for content in added_tokens
    ):
        return False
    for space in " \t\n\v\f\r":
        probe = f"{space}a{space}b{space}.{space}.{space}{space}1{space}2{space}"
        probe = (
            tokenizer.normalizer.normalize_str(probe) if tokenizer.normalizer else probe
        )
        if [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        ] != list("ab..12"):
            return False
    return True


class CachedWordEncoder:
    """Word-level encoder that caches up to ``capacity`` bytes of words and their token ids.

    Frequent words appear early in any corpus, so entries are never evicted when the cache is full.
    """

    def __init__(self, encode_words: Encoder, capacity: int = _MEMO_BYTES):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened ``words`` and per-text ``offsets``."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_string())
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[cache_hits]] = cache_hits
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = (
            pa.concat_arrays([self._ids, self._encode_words(new_words)])
            if len(new_words)
            else self._ids
        )
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return concat_lists_by_offsets(
            ids.take(cache_indices).take(dict_encoded.indices), offsets
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in space-joined batches to amortize call overhead, then map tokens back to words by offset."""
    ids = []
    counts = []
    lengths = pc.utf8_length(words).to_numpy() + 1
    for batch in slice_by_size(lengths + ROW_BYTES, _CALL_BYTES):
        encoding = tokenizer.encode(
            " ".join(words[batch].to_pylist()), add_special_tokens=False
        )
        ids += encoding.ids
        counts.append(
            np.diff(
                np.searchsorted(
                    [start for start, _ in encoding.offsets],
                    lengths_to_offsets(lengths[batch]),
                )
            )
        )
    return to_list_array(
        lengths_to_offsets(np.concatenate(counts)), np.array(ids, np.int32)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = []
    for batch in slice_by_size(byte_lengths(texts) + ROW_BYTES, _CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[batch].to_pylist(), add_special_tokens=False
        )
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
        )
    return pa.chunked_array(chunks, TOKEN_IDS_TYPE).combine_chunks()
