"""Tests for PII detection against reference regexes, and for disclosure risk on hand-checkable corpora.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coatcast.llm.personal_data import find_entities
from coatcast.llm.queries import personal_data_spans
from coatcast.llm.sanitisation import sanitise
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import read_rows, records


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(digit) << i % 2)))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}

FRAGMENTS = [
    *"a_.@+- (é😀\n",
    "a@b.c",
    "1",
    "0255",
    "256",
    "1.2",
    "1.2.3.4",
    "4111 1111",
    "11111111",
    "+1 (555) 010",
]


def plain_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_PII_RULES[kind][1](match[0])
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_entities_match_reference_rules(texts):
    entities = find_entities(pa.array(texts, pa.string()))
    assert [
        [span[:3] for span in entities.get(i, [])] for i in range(len(texts))
    ] == list(map(plain_spans, texts))


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 500_000} {'1' * 500_000} {'9' * 5000}.1.1.1 a@b.c 1.2.3.4"
    assert [
        text[start:end] for _, start, end, _ in find_entities(pa.array([text]))[0]
    ] == ["a@b.c", "1.2.3.4"]


def town() -> list[tuple]:
    """Build a corpus in which "Zofia" and "Quaestor" co-occur with one email address.

    "Zofia" shares a prefix with a frequent word and also appears once without the address.
    """
    rows = [(i, f"write to the zoffice number{i}") for i in range(200)]
    return rows + [
        (
            200,
            "Write to Zofia, the Quaestor: zk@town.example" + " the" * 20 + " (ZOFIA)",
        ),
        (201, "write to quaestor Zofia at <ZK@town.example> once"),
        (202, "Zofia"),
        (203, "unique 10.0.0.1"),
    ]


def test_disclosing_terms_are_generalised_or_removed(spark, either_plan):
    changed_df = sanitise(make_dataframe(spark, town())).filter(
        "size(spans) > 0 OR sanitised != text"
    )
    assert collect_sorted_tuples(changed_df, "doc_id", "sanitised") == [
        (200, "Write to zof*, the [REMOVED]: [EMAIL]" + " the" * 20 + " (zof*)"),
        (201, "write to [REMOVED] zof* at <[EMAIL]> once"),
        (203, "unique [IP]"),
    ]


def test_corpus_wide_redaction_respects_disclosure_threshold(spark):
    # The disclosure score of "Zofia" for the email address is log(2 * 204 / (2 * 3)) / log(204 / 2) = 0.912.
    for threshold, expected in {0.91: "zof*", 0.92: "Zofia"}.items():
        sanitised_df = sanitise(
            make_dataframe(spark, town()), max_disclosure=threshold, everywhere=True
        )
        assert collect_sorted_tuples(
            sanitised_df.filter("doc_id = 202"), "sanitised"
        ) == [(expected,)]


def test_terms_are_counted_and_redacted_at_any_distance_from_entity(spark, either_plan):
    # The email address is in a third of the rows. "Kowalczyk" is far from it in all of those, "Quaestor" in half.
    filler = " the" * 30
    pii_texts = [
        f"Kowalczyk{filler} Quaestor zk@town.example",
        f"Kowalczyk Quaestor{filler} zk@town.example",
    ]
    rows = list(enumerate(pii_texts * 5 + [filler] * 20))
    expected = [
        (i, re.sub("Kowalczyk|Quaestor", "[REMOVED]", re.sub("zk@.+", "[EMAIL]", text)))
        for i, text in rows
    ]
    assert collect_sorted_tuples(
        sanitise(make_dataframe(spark, rows)), "doc_id", "sanitised"
    ) == sort_rows(expected)


def test_term_adjacent_to_entity_is_counted(spark):
    rows = list(enumerate(["Kowalczyk<zk@town.example>"] * 2 + ["other"] * 4))
    assert (
        collect_sorted_tuples(
            sanitise(make_dataframe(spark, rows)).filter("doc_id < 2"), "sanitised"
        )
        == [("[REMOVED]<[EMAIL]>",)] * 2
    )


def test_redacted_terms_match_brute_force_cooccurrence_counts(spark):
    rng, rows = random.Random(3), []
    for i in range(120):
        person = int(rng.expovariate(0.3))
        words = [f"w{int(rng.expovariate(0.03))}" for _ in range(30)] + [
            f"name{person}"
        ] * (i % 5 > 0)
        words += [f"p{person}@town.example", f"10.0.0.{person}"] * (i % 4 > 0) + [
            "10.1.1.1"
        ] * (i % 7 == 0)
        rows.append((i if i % 9 else None, " ".join(rng.sample(words, len(words)))))
    rows += rows[:10]
    entities = {
        text: {text[start:end] for _, start, end in plain_spans(text)}
        for _, text in rows
    }
    doc_freq = Counter(word for _, text in rows for word in set(text.split()))
    pair_counts = Counter(
        pair
        for _, text in rows
        for pair in product(entities[text], set(text.split()) - entities[text])
    )

    def discloses(entity: str, term: str) -> bool:
        pair_count = pair_counts[entity, term]
        inverse_freq = len(rows) / doc_freq[entity]
        return (
            pair_count >= 2
            and math.log(inverse_freq * pair_count / doc_freq[term], inverse_freq) > 0.8
        )

    actual = sanitise(make_dataframe(spark, rows)).select("text", "spans").collect()
    redacted = [
        [text[span.start : span.end] for span in spans if span.kind == "term"]
        for text, spans in actual
    ]
    assert len(actual) == len(rows) and any(redacted)
    for (text, _), terms in zip(actual, redacted):
        assert terms == [
            word
            for word in text.split()
            if any(discloses(entity, word) for entity in entities[text])
        ]


def test_preserves_edge_case_text_and_fully_redacts_overlapping_entities(spark):
    rows = [
        *make_edge_case_documents(),
        (None, "😀 +1.2.3.4 5678 x@1.2.3.4"),
        (13, "4111 1111 1111 1111"),
        (13, "1.1.1.1"),
    ]
    expected = [(row[0], row[1] or "") for row in make_edge_case_documents()]
    expected += [(None, "😀 [PHONE] [EMAIL]"), (13, "[CARD]"), (13, "[IP]")]
    assert collect_sorted_tuples(
        sanitise(make_dataframe(spark, rows)), "doc_id", "sanitised"
    ) == sort_rows(expected)


def test_no_disclosure_for_empty_input_or_entity_in_every_document(spark, no_docs):
    assert sanitise(no_docs).collect() == []
    assert (
        collect_sorted_tuples(
            sanitise(make_dataframe(spark, [(1, "ask a@b.example")] * 2)), "sanitised"
        )
        == [("ask [EMAIL]",)] * 2
    )


def test_report_includes_all_base_spans_and_no_spans_for_clean_documents(
    spark, data_folder
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(data_folder / "sf0.01", "documents")
    }
    rows = records(personal_data_spans(spark, str(data_folder / "sf0.01")))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and any(
        "term:" in row["spans"] for row in rows
    )
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            serialised.count(kind) for kind in REFERENCE_PII_RULES
        ]
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised) and bool(row["spans"]) == bool(spans)
