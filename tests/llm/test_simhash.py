"""Tests for SimHash and its index against a bit-by-bit reference implementation and all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from coatcast.llm.components import connected_components
from coatcast.llm.gray_index import choose_tables, find_spanning_edges
from coatcast.llm.queries import near_copies
from coatcast.llm.simhash import drop_near_duplicates, find_simhash_components
from tests.llm.corpora import (
    by_id,
    make_edge_case_documents,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import read_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_component_ids(fingerprints: list[int], max_bits: int = 4) -> list[int]:
    """Return the lowest list index in each fingerprint's connected component."""
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_bits and labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_edge_case_fingerprints_and_components_match_reference(docs, either_plan):
    rows = sorted(make_edge_case_documents(), key=by_id)
    fingerprints = [fingerprint(row[1]) for row in rows]
    root_indices = expected_component_ids(fingerprints)
    expected = [
        (row[0], value, rows[i][0])
        for row, value, i in zip(rows, fingerprints, root_indices)
    ]
    assert sort_rows(
        (a, value % 2**64, b)
        for a, value, b in collect_sorted_tuples(find_simhash_components(docs))
    ) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "source"
    ) == sort_rows(rows[i] for i in set(root_indices))


@pytest.mark.parametrize(
    ("max_bits", "supposed_count", "tables"),
    [(4, 900, 5), (4, 10**6, 15), (2, 10**12, 10)],
)
def test_index_components_match_all_pairs_comparison(
    spark, max_bits, supposed_count, tables
):
    rng = random.Random(max_bits)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    values += [flip_bits(values[5], rng.randint(1, 4)) for _ in range(300)]
    for _ in range(450):
        values.append(
            flip_bits(
                rng.choice(values), rng.choice([max_bits, max_bits, max_bits + 1])
            )
        )
    values = sorted({(value + 2**63) % 2**64 - 2**63 for value in values})
    assert len(choose_tables(max_bits, supposed_count / 24)) == tables
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    components_df = connected_components(
        find_spanning_edges(df, supposed_count, max_bits, tile_size=24, fan_out=8)
    )
    pairs = zip(values, (values[i] for i in expected_component_ids(values, max_bits)))
    assert collect_sorted_tuples(components_df) == sort_rows(
        (value, root) for value, root in pairs if value != root
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_simhash_components(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_report_matches_reference_on_full_table(spark, data_folder):
    rows = sorted(
        (row["doc_id"], fingerprint(row["text"]))
        for row in read_rows(data_folder / "sf0.001", "documents")
    )
    root_indices = expected_component_ids([value for _, value in rows])
    expected = [
        (doc_id, f"{value:016x}", rows[i][0])
        for (doc_id, value), i in zip(rows, root_indices)
    ]
    assert collect_sorted_tuples(
        near_copies(spark, str(data_folder / "sf0.001"))
    ) == sort_rows(expected)
