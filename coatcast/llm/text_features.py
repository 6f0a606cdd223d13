"""Document-level term vectors built from three feature groups: words, character classes and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from coatcast.llm.batches import (
    byte_lengths,
    flatten_bytes,
    list_lengths,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)

# Each string defines one character class. All other bytes are treated as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n\r\t\v\f",
    ".",
    ",;:",
    "!?",
    "|/\\",
    "#$%&*+=^~",
    "@_-",
)
_CHARACTER_CLASSES += ("()[]{}<>", "'\"`")

_WORD_BUCKETS, _SCALE_STEPS = 512, 16

# Feature group weights for cosine similarity. Words mostly reflect language and topic, so they get the lowest weight.
_WORD_WEIGHT = 0.5
_SHAPE_WEIGHT = 1.0
_REPETITION_WEIGHT = 0.7

DIMENSIONS = _WORD_BUCKETS + (len(_CHARACTER_CLASSES) + 1) ** 2 + 3 * _SCALE_STEPS


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the weighted square roots of the relative term frequencies in each feature group.

    - Lowercased words, hashed into buckets.
    - Character-class bigrams, such as an uppercase letter followed by a symbol.
    - Word lengths, and the distance to the previous occurrence of each word and line in the same text.
    """
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    classes = byte_to_class[flatten_bytes(texts)]
    byte_offsets = lengths_to_offsets(byte_lengths(texts))
    prev_classes = np.roll(classes, 1)
    prev_classes[byte_offsets[byte_offsets < len(classes)]] = byte_to_class[ord("\n")]

    words, word_offsets = split_words(pc.ascii_lower(texts))
    dict_encoded = words.dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.large_binary()).to_pylist()
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.int64, len(vocabulary))
        % _WORD_BUCKETS
    )
    word_ids = dict_encoded.indices.to_numpy()
    lines = pc.split_pattern(texts, "\n")
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    line_offsets = lengths_to_offsets(list_lengths(lines))
    features = (
        (_WORD_WEIGHT, buckets[word_ids], word_offsets, _WORD_BUCKETS),
        (
            _SHAPE_WEIGHT,
            prev_classes * (len(_CHARACTER_CLASSES) + 1) + classes,
            byte_offsets,
            (len(_CHARACTER_CLASSES) + 1) ** 2,
        ),
        (
            _REPETITION_WEIGHT,
            np.minimum(byte_lengths(words), _SCALE_STEPS) - 1,
            word_offsets,
            _SCALE_STEPS,
        ),
        (
            _REPETITION_WEIGHT,
            _bucket_repeat_distances(word_ids, word_offsets),
            word_offsets,
            _SCALE_STEPS,
        ),
        (
            _REPETITION_WEIGHT,
            _bucket_repeat_distances(line_ids, line_offsets),
            line_offsets,
            _SCALE_STEPS,
        ),
    )
    return np.hstack(
        [
            weight * _sqrt_term_frequencies(terms, offsets, size)
            for weight, terms, offsets, size in features
        ]
    )


def _bucket_repeat_distances(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each item's previous occurrence in its text, or 0 if none."""
    sorted_keys = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
    distances = np.empty(len(ids), np.int64)
    distances[sorted_keys & 0xFFFFFFFF] = np.diff(sorted_keys, prepend=-1 << 32)
    is_repeat = distances <= np.arange(len(ids)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return np.minimum(np.frexp(distances * is_repeat)[1], _SCALE_STEPS - 1)


def _sqrt_term_frequencies(
    terms: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * size + terms,
        minlength=(len(offsets) - 1) * size,
    )
    return np.sqrt(counts.reshape(-1, size) / np.maximum(np.diff(offsets), 1)[:, None])
