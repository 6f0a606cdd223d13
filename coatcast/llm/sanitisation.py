"""Redact personal data (PII) and the correlated terms that could disclose it.

Every value detected by :mod:`coatcast.llm.personal_data` is a protected *entity*. Following Sánchez and
Batet, a term's *disclosure* score is the fraction PMI(entity; term) / IC(entity) of the entity's
information content that it reveals. Given N documents, where n(e) contain the entity, n(t) the term and
n(e, t) both at any distance, the score is log(n(e, t) N / (n(e) n(t))) / log(N / n(e)). It is 1 for a
term that never occurs without the entity, and near 0 for a term that is independent of it.

A *term* is a word outside any entity, lowercased and stripped of leading and trailing punctuation. Its
*stem*, the first few characters followed by an asterisk, is a generalised term whose disclosure is
scored in the same way.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from coatcast.llm.batches import (
    to_list_array,
    byte_lengths,
    offsets_to_parent_indices,
    split_words,
    iter_text_batches,
    make_text_udf,
)
from coatcast.llm.documents import WORD_PATTERN, join_as_struct, row_key, whole_text
from coatcast.llm.personal_data import Span, find_entities
from coatcast.llm.screening import maybe_among
from coatcast.operators.checkpoints import cut
from coatcast.operators.partitioning import skew_aware_join

MAX_DISCLOSURE, MIN_DOCUMENTS = 0.8, 2

_STEM_CHARACTERS, _REMOVED = 3, "[REMOVED]"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "replacement": pa.string(),
        }
    )
)
_RESULT_TYPE = from_arrow_type(pa.struct({"spans": _SPANS_TYPE, "text": pa.string()}))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_documents: int = MIN_DOCUMENTS,
    everywhere: bool = False,
) -> DataFrame:
    """Add the redaction ``spans`` (kind, start, end, replacement) and the ``sanitised`` text to ``docs``.

    Entities are always redacted. A term is redacted if its disclosure score for an entity exceeds
    ``max_disclosure`` and the two co-occur in at least ``min_documents`` documents. The term is replaced
    by its stem, or removed if the stem also exceeds the threshold. This applies to every document that
    mentions the entity or, with ``everywhere``, to every document containing the term. Spans are ordered
    by kind (email, ip, card, phone, term) and start; where they overlap, the first supplies the replacement.

    Texts are scanned in full regardless of length, and null text is treated as empty. Every row counts
    as a document, including duplicate rows and null ids. Terms exactly at the threshold are kept, and
    an entity that appears in every document causes no term redactions. Existing columns with either
    output name are overwritten, and empty input returns an empty result.
    """
    texts = docs.select(row_key().alias("key"), whole_text().alias("text"))
    num_docs = docs.count()
    pairs = _find_candidate_pairs(texts, num_docs, max_disclosure, min_documents)
    risky_pairs = compute_disclosure_scores(pairs, num_docs, min_documents).where(
        col("disclosure") > max_disclosure
    )
    if everywhere:
        terms = cut(risky_pairs.select("term").distinct())
        to_redact = skew_aware_join(
            maybe_among(_explode_terms(texts), terms, "term"),
            terms,
            ["term"],
            spread_by="key",
        )
    else:
        to_redact = skew_aware_join(
            pairs,
            risky_pairs.select("entity", "term"),
            ["entity", "term"],
            spread_by="key",
        )

    def redact(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, risky_terms in batches:
            for chunk in iter_text_batches(byte_lengths(batch)):
                yield _redact_texts(batch[chunk], risky_terms[chunk])

    # Each document's collected term list is bounded by the length of its text.
    joined, temp_col = join_as_struct(
        docs,
        to_redact.groupBy("key").agg(collect_set("term").alias("terms")),
        row_key(),
        "left",
    )
    joined = joined.withColumn(
        temp_col, arrow_udf(redact, _RESULT_TYPE)(whole_text(), col(temp_col)["terms"])
    )
    output_cols = {
        "spans": col(temp_col)["spans"],
        "sanitised": coalesce(col(temp_col)["text"], whole_text()),
    }
    return joined.withColumns(output_cols).drop(temp_col)


def compute_disclosure_scores(
    pairs: DataFrame, num_docs: int, min_documents: int
) -> DataFrame:
    """Compute ``disclosure`` for each ``entity`` and ``term`` that co-occur in at least ``min_documents`` documents.

    ``pairs`` has one row per document, entity and term, with the document frequencies ``with_entity`` and ``with_term``.
    """
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        count("*").alias("together")
    )
    pair_counts = pair_counts.where(col("together") >= min_documents)
    information_content = log(num_docs / col("with_entity"))
    mutual_information = information_content + log(col("together") / col("with_term"))
    return pair_counts.withColumn(
        "disclosure", try_divide(mutual_information, information_content)
    )


def _find_candidate_pairs(
    texts: DataFrame, num_docs: int, max_disclosure: float, min_documents: int
) -> DataFrame:
    """Return entity-term pairs for :func:`compute_disclosure_scores`, each with its document ``key``.

    Pairs are pruned when n(e) and n(t) alone show that they cannot exceed the threshold.
    """
    mentions = _find_recurring_entities(texts, num_docs, min_documents)
    context_terms = cut(
        _explode_terms(maybe_among(texts, mentions, "key")), columnar=True
    )
    occurrences = maybe_among(
        _explode_terms(texts).select("term"), context_terms, "term"
    )
    doc_freqs = (
        occurrences.groupBy("term")
        .agg(count("*").alias("with_term"))
        .where(col("with_term") >= min_documents)
    )
    pairs = skew_aware_join(
        skew_aware_join(context_terms, doc_freqs, ["term"], spread_by="key"),
        mentions,
        ["key"],
        spread_by="term",
    )
    # Since n(e, t) <= n(e), a term with a higher document frequency than this cannot exceed the threshold.
    max_doc_freq = col("with_entity") * F.pow(
        num_docs / col("with_entity"), 1 - max_disclosure
    )
    return pairs.where(col("with_term") <= ceil(max_doc_freq))


def _find_recurring_entities(
    texts: DataFrame, num_docs: int, min_documents: int
) -> DataFrame:
    """Return one row per ``key`` and ``entity`` for entities in at least ``min_documents`` documents, but not in all.

    ``with_entity`` is the document frequency. Entities with identical document sets are disclosed by the
    same terms, so only one representative is kept. Otherwise, duplicates of an address list would produce
    the Cartesian product of its addresses and its words.
    """
    entity_hashes_udf = make_text_udf(_extract_entity_hashes, "array<binary>")
    mentions = cut(
        texts.select("key", explode(entity_hashes_udf("text")).alias("entity")),
        columnar=True,
    )
    doc_set_digest = struct(
        *(F.sum(xxhash64(lit(seed), "key").cast("decimal(20, 0)")) for seed in range(2))
    )
    entity_counts = mentions.groupBy("entity").agg(
        count("*").alias("with_entity"), doc_set_digest.alias("digest")
    )
    recurring = entity_counts.where(
        col("with_entity").between(min_documents, num_docs - 1)
    )
    representatives = (
        recurring.groupBy("with_entity", "digest")
        .agg(F.min("entity").alias("entity"))
        .drop("digest")
    )
    return cut(
        skew_aware_join(
            mentions, representatives, ["entity"], spread_by="key"
        ).distinct(),
        columnar=True,
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key",
        explode(make_text_udf(_extract_distinct_terms, "array<string>")("text")).alias(
            "term"
        ),
    )


def _extract_terms_and_stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each word's term and stem. Both are null for punctuation-only words."""
    terms = pc.utf8_lower(pc.ascii_trim(words.cast(pa.string()), string.punctuation))
    terms = pc.if_else(pc.equal(terms, ""), None, terms)
    return terms, pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, _STEM_CHARACTERS), "*", ""
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct terms and stems in each text."""
    words, offsets = split_words(_mask_entities(texts))
    encoded = words.dictionary_encode()
    vocabulary = pa.concat_arrays(
        _extract_terms_and_stems(encoded.dictionary)
    ).dictionary_encode()
    ids = (
        vocabulary.indices.fill_null(-1)
        .to_numpy()
        .reshape(2, len(encoded.dictionary))[:, encoded.indices.to_numpy()]
    )
    doc_term_keys = np.sort((offsets_to_parent_indices(offsets) << 32 | ids).ravel())
    doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) != 0]
    term_offsets = np.searchsorted(doc_term_keys, np.arange(len(offsets)) << 32)
    return to_list_array(
        term_offsets, vocabulary.dictionary.take(doc_term_keys & 0xFFFFFFFF)
    )


def _mask_entities(texts: pa.Array) -> pa.Array:
    entities_by_row = find_entities(texts)
    masked = [
        _replace(texts[row].as_py(), entities_by_row[row], pad=True)
        for row in sorted(entities_by_row)
    ]
    return pc.replace_with_mask(
        texts,
        np.isin(np.arange(len(texts)), list(entities_by_row)),
        pa.array(masked, texts.type),
    )


def _find_non_entity_words(text: str, entities: list[Span]) -> list[re.Match]:
    """Return the word matches in ``text`` after masking its entities with spaces."""
    return list(re.finditer(WORD_PATTERN, _replace(text, entities, pad=True)))


def _extract_entity_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's distinct entities, hashed to keep raw values out of intermediate tables."""
    hashes = [[]] * len(texts)
    for row, entities in find_entities(texts).items():
        text = texts[row].as_py()
        entity_keys = {
            f"{kind}:{text[start:end].lower()}" for kind, start, end, _ in entities
        }
        hashes[row] = sorted(
            xxhash.xxh3_128_digest(entity_key.encode()) for entity_key in entity_keys
        )
    return pa.array(hashes, pa.list_(pa.binary()))


def _redact_texts(texts: pa.Array, risky_terms: pa.Array) -> pa.Array:
    """Return each text's redaction spans and sanitised text. The latter is null if nothing is redacted."""
    spans = [[]] * len(texts)
    sanitised = [None] * len(texts)
    entities_by_row = find_entities(texts)
    for row in (
        entities_by_row.keys() | pc.indices_nonzero(risky_terms.is_valid()).to_pylist()
    ):
        text = texts[row].as_py()
        entities = entities_by_row.get(row, [])
        row_terms = risky_terms[row].values
        spans[row] = entities + (
            list(_find_term_spans(text, entities, row_terms))
            if row_terms is not None
            else []
        )
        sanitised[row] = _replace(text, spans[row])
    return pa.StructArray.from_arrays(
        [pa.array(spans, _SPANS_TYPE), pa.array(sanitised, pa.string())],
        ["spans", "text"],
    )


def _find_term_spans(
    text: str, entities: list[Span], risky_terms: pa.Array
) -> Iterator[Span]:
    matches = _find_non_entity_words(text, entities)
    terms, stems = _extract_terms_and_stems(
        pa.array([match[0] for match in matches], pa.string())
    )
    risky_set = set(risky_terms.to_pylist())
    for index in pc.indices_nonzero(
        pc.is_in(terms, risky_terms.cast(pa.string()))
    ).to_pylist():
        word = matches[index][0]
        stem = stems[index].as_py()
        start = matches[index].end() - len(word.lstrip(string.punctuation))
        length = len(word.strip(string.punctuation))
        yield Span(
            "term",
            start,
            start + length,
            _REMOVED if stem in risky_set or length <= _STEM_CHARACTERS else stem,
        )


def _replace(text: str, spans: list[Span], pad: bool = False) -> str:
    """Apply the span replacements to ``text``. With ``pad``, mask the spans with spaces to preserve offsets."""
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(spans, key=lambda span: span.start):
        if end > cursor:
            parts += [
                text[cursor:start],
                (
                    " " * (end - max(start, cursor))
                    if pad
                    else replacement * (start >= cursor)
                ),
            ]
            cursor = end
    return "".join([*parts, text[cursor:]])
