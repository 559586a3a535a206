"""Tests for SimHash fingerprints and components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from skipcast.llm.simhash import block_masks, drop_near_duplicates, simhash_components
from tests.llm import support
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def make_near_duplicate_documents() -> list[tuple[int, str]]:
    rng, texts = random.Random(4), []
    for cluster_id, cluster_size in enumerate([60, 5, 2, 1]):
        for member in range(cluster_size):
            words = random_text(cluster_id, 300).split()
            words[rng.randrange(300)] = random_text((cluster_id, member), 1)
            texts.append(" ".join(words))
    texts += [
        "One",
        "oNE",
        "two words",
        "TWO\x0b\twords\r\n",
        "É a b c",
        "é a b c",
        "a\xa0b\x1cc",
    ]
    texts += [None, "", " \n", "x " * 70_000 + "y z"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("max_distance", "piece_rows"), [(2, 1024), (3, 4)])
def test_components_match_brute_force(spark, max_distance, piece_rows):
    rows = make_near_duplicate_documents()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    actual = simhash_components(
        table(spark, rows), max_distance=max_distance, piece_rows=piece_rows
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == support.components(
        fingerprints, similar_pairs
    )


def test_any_two_bit_flips_leave_at_least_one_blocking_key_unchanged():
    masks = block_masks(max_distance=2, key_blocks=2)
    for a, b in combinations(range(64), 2):
        assert any(mask & (1 << a | 1 << b) == 0 for mask in masks)


def test_assigns_component_to_each_edge_case_row(spark):
    result_df = simhash_components(
        with_conflicting_columns(table(spark, make_edge_case_documents()))
    )
    expected = [
        (901, 901),
        (902, 901),
        (903, 901),
        (None, 901),
        (None, None),
        (904, 904),
    ]
    expected += 2 * [(905, 905), (906, 906)]
    assert to_sorted_tuples(
        result_df.select("doc_id", "component_id").collect()
    ) == to_sorted_tuples(expected)


def test_keeps_exactly_one_row_per_component(spark):
    text = random_text("copied", 200)
    docs_df = with_conflicting_columns(
        table(spark, [(2, text), (1, text.upper()), *make_edge_case_documents()])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert (
        deduplicated_df.columns == docs_df.columns
        and support.preserves_conflicting_columns(rows)
    )
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 901, 904, 905, 906, 906]
