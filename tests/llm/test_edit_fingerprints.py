"""Test edit fingerprints against a stepwise random walk, and clustering against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coatcast.llm import edit_walks
from coatcast.llm.edit_fingerprints import (
    EditTolerance,
    _find_candidate_pairs,
    compare_texts,
    cluster_by_edit_distance,
    with_edit_fingerprints,
)
from coatcast.llm.edit_walks import (
    EmbeddingConfig,
    RandomWalkEmbedder,
    compute_edit_distances,
)
from tests.llm.corpora import (
    by_id,
    make_dataframe,
    make_edge_case_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

WALKER = RandomWalkEmbedder(EmbeddingConfig())


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def add_typos(text: str, count: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def stepwise_fingerprint(text: str) -> bytes:
    samples = []
    for origin, candidates in zip(
        WALKER._origins.ravel().tolist(), WALKER._candidates.tolist()
    ):
        embedding, pos = [], 0
        while pos < len(text):
            char_hash = ord(text[pos]) * int(edit_walks._SCATTER_32) % 2**32
            pos += bool(
                WALKER._stays[
                    (origin + len(embedding) + char_hash) % len(WALKER._stays)
                ]
                == 1
            )
            embedding.append(char_hash)
        steps = [
            max(step for step in candidate_steps if step < len(embedding))
            for candidate_steps in candidates
        ]
        samples += [
            (step << 32 ^ embedding[step]) * int(edit_walks._SCATTER_64) % 2**64 >> 56
            for step in steps
        ]
    return bytes(samples)


def test_fingerprints_match_stepwise_reference():
    texts = ["a", "😀\0é", "a" * 500, *(generate_text(i, 15 * i) for i in range(1, 20))]
    assert list(map(bytes, WALKER.fingerprints(pa.array(texts)))) == list(
        map(stepwise_fingerprint, texts)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(*[st.text("abé", max_size=14)] * 2, st.integers(0, 15)),
        min_size=1,
        max_size=5,
    )
)
def test_edit_distance_is_exact_up_to_limit(pairs):
    left, right, limits = zip(*pairs)
    expected = [
        distance if (distance := levenshtein(a, b)) <= limit else -1
        for a, b, limit in pairs
    ]
    assert (
        compute_edit_distances(
            pa.array(left), pa.array(right), np.array(limits)
        ).tolist()
        == expected
    )


def test_edge_case_fingerprints_depend_only_on_text(docs, no_docs):
    expected = [
        (row[0], WALKER.fingerprints(pa.array([row[1] or ""])).tobytes())
        for row in make_edge_case_documents()
    ]
    assert collect_sorted_tuples(
        with_edit_fingerprints(docs), "doc_id", "fingerprint"
    ) == sort_rows(expected)
    assert (1, bytes(256)) in expected
    assert (
        with_edit_fingerprints(no_docs).collect()
        == cluster_by_edit_distance(no_docs).collect()
        == []
    )


def test_similarity_decreases_with_edit_distance_and_most_near_duplicates_are_verified(
    spark,
):
    texts = [generate_text(seed, 150) for seed in range(100)]
    rows = [
        (a, add_typos(a, 3, i), a[:400] + b[400:], b)
        for i, (a, b) in enumerate(zip(texts, texts[::-1]))
    ]
    df = spark.createDataFrame(
        [*rows, (None, "", None, "a")], "a string, b string, c string, d string"
    )
    *comparisons, null_comparison = [
        row.compared for row in compare_texts(df, *"abcd").collect()
    ]
    identical, typos, half_shared, unrelated = np.array(
        [[entry.likeness for entry in row] for row in comparisons]
    ).T
    assert (
        (identical == 1).all()
        and typos.mean() > 0.8 > half_shared.mean() > 0.4
        and half_shared.min() > unrelated.max()
    )
    assert np.mean([row[1].edits in (1, 2, 3) for row in comparisons]) >= 0.95
    assert {entry.edits for row in comparisons for entry in row[2:]} == {None}
    assert [(entry.likeness, entry.edits) for entry in null_comparison] == [
        (1, 0),
        (1, 0),
        (1, 0),
        (0, None),
    ]


def test_long_texts_are_verified_up_to_relative_edit_threshold():
    text = generate_text(1, 3000)[:10_000]
    edited_texts = pa.array(
        [text[:5000] + "#" * edits + text[5000 + edits :] for edits in (65, 300, 301)]
    )
    assert EditTolerance().distances(pa.array([text] * 3), edited_texts).tolist() == [
        65,
        300,
        -1,
    ]
    assert EditTolerance(max_edits=65).distances(
        pa.array([text] * 3), edited_texts
    ).tolist() == [65, -1, -1]


def test_long_candidate_pairs_are_filtered_by_relative_edit_threshold(spark):
    members_df = spark.sql(
        "SELECT *, 0 AS band, node AS root, 1 AS leader_root, array_repeat(0L, 32) AS parities "
        "FROM VALUES (1, 10000), (2, 10200), (3, 11000) AS members(node, length)"
    )
    assert collect_sorted_tuples(
        _find_candidate_pairs(members_df, EditTolerance())
    ) == [(1, 2)]


def test_clusters_include_all_verified_pairs_that_share_a_band(spark, either_plan):
    tolerance = EditTolerance(max_edits=3)
    mutated_texts = [generate_text(7, 200)]
    for seed in range(40):
        mutated_texts.append(
            add_typos(random.Random(seed).choice(mutated_texts), 2 + seed % 3, seed)
        )
    rows = sorted(
        [
            *make_edge_case_documents(),
            *((1000 + i, text) for i, text in enumerate(mutated_texts)),
        ],
        key=by_id,
    )
    texts = pa.array([row[1] or "" for row in rows])
    bands, labels = WALKER.fingerprints(texts).view(np.uint64), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (bands[a] == bands[b]).any() and tolerance.distances(
            texts.take([a]), texts.take([b])
        ) >= 0:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    expected = sort_rows((row[0], rows[label][0]) for row, label in zip(rows, labels))
    assert (
        collect_sorted_tuples(
            cluster_by_edit_distance(make_dataframe(spark, rows), tolerance=tolerance)
        )
        == expected
    )
    assert (11, 9) in expected and 3 < len(
        {label for row, label in zip(rows, labels) if row[1] in mutated_texts}
    ) < 30
