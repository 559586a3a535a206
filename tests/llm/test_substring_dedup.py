"""Tests for paragraph and passage deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from skipcast.llm.paragraph_dedup import MinHashBanding, remove_repeated_paragraphs
from skipcast.llm.passage_dedup import (
    remove_repeated_passages,
    remove_repeated_substrings,
)
from tests.llm import support
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
)


def jaccard(a: str, b: str) -> float:
    shingles_a, shingles_b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (a.lower().split(), b.lower().split())
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def test_tuning_selects_longest_bands_meeting_target_recall():
    banding = MinHashBanding.tuned(threshold=0.8, recall=0.99, max_hashes=64)
    assert banding == MinHashBanding(bands=12, rows=5)
    assert (
        banding.collision_chance(0.8) >= 0.99 and banding.collision_chance(0.3) < 0.03
    )
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashBanding.tuned(threshold=0.1, recall=0.999, max_hashes=8)


@pytest.mark.parametrize("piece_rows", [1024, 4])
def test_keeps_first_paragraph_per_component(spark, piece_rows):
    rng, paragraphs = random.Random(8), {}
    for position in [(doc_id, line) for doc_id in range(30) for line in range(3)]:
        words = random_text(
            rng.choice(["common", "common", "rare", position]), 120
        ).split()
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            words[rng.randrange(120)] = random_text(rng.random(), 1)
        paragraphs[position] = " ".join(words)
    pairs = combinations(paragraphs, 2)
    edges = [(a, b) for a, b in pairs if jaccard(paragraphs[a], paragraphs[b]) >= 0.8]
    first_positions = set(support.components(paragraphs, edges).values())
    assert 20 < len(first_positions) < 60

    def build_documents(positions, ids_with_heading) -> list[tuple[int, str]]:
        doc_lines = [
            [paragraphs[p] for p in sorted(positions) if p[0] == doc_id]
            for doc_id in range(30)
        ]
        doc_lines = [
            ["Heading", *lines] if doc_id in ids_with_heading else lines
            for doc_id, lines in enumerate(doc_lines)
        ]
        return [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines)]

    docs_df = table(spark, build_documents(paragraphs, ids_with_heading=range(30)))
    result_df = remove_repeated_paragraphs(docs_df, piece_rows=piece_rows)
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(build_documents(first_positions, ids_with_heading=[0]))


def test_removes_all_ngrams_seen_in_earlier_documents(spark):
    rng = random.Random(9)
    sources = [random_text(seed, 40).split() for seed in range(4)]
    rows = []
    for doc_id in range(40):
        words = []
        for part in range(3):
            start = rng.randrange(30)
            words += random_text((doc_id, part), rng.randrange(3)).split()
            words += rng.choice(sources)[start : start + rng.randrange(5, 25)]
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words)))
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = text.split()
        ngrams = [tuple(words[i : i + 10]) for i in range(len(words) - 9)]
        removed_indices = {
            i + n for i, ngram in enumerate(ngrams) if ngram in seen for n in range(10)
        }
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)
    actual = remove_repeated_passages(table(spark, rows), min_words=10).collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected


def test_removes_short_duplicate_paragraphs_and_preserves_blank_lines(spark):
    line = random_text("line", 15)
    rows = [
        (1, f"Menu\n{line}"),
        (2, f"Menu\n{line}"),
        (3, f"{line} too\n \nEnd"),
        (4, " \n\nNew"),
    ]
    actual = remove_repeated_substrings(table(spark, rows)).collect()
    assert to_sorted_tuples(actual) == [
        (*rows[0], 0, 0),
        (2, "", 2, 0),
        (3, " \nEnd", 1, 0),
        (*rows[3], 0, 0),
    ]


def test_detects_duplicate_passage_spanning_removed_paragraph(spark):
    passage = f"{random_text('head', 15)}\n{random_text('middle', 30)}\n{random_text('tail', 15)}"
    rows = [
        (doc_id, f"{random_text(doc_id, 40)} {passage} {random_text(-doc_id, 40)}")
        for doc_id in (1, 2)
    ]
    actual = remove_repeated_substrings(table(spark, rows)).collect()
    assert to_sorted_tuples(actual) == [
        (*rows[0], 0, 0),
        (2, f"{random_text(2, 40)} {random_text(-2, 40)}", 1, 1),
    ]


def test_removes_embedded_duplicate_passage_and_preserves_edge_case_rows(spark):
    passage = random_text("passage", 50)
    short_passage = random_text("short", 49)
    prefix = random_text("before", 80)
    suffix = random_text("after", 80)
    unchanged_rows = [
        (
            1,
            f"{random_text('a', 90)} {passage} {random_text('b', 90)} {short_passage} {random_text('c', 90)}",
        ),
        (3, f"{random_text('d', 90)} {short_passage} {random_text('e', 90)}"),
        *make_edge_case_documents(),
    ]
    rows = [
        *unchanged_rows,
        (2, f"{prefix} é {passage.upper()} {suffix}"),
        (None, unchanged_rows[0][1]),
    ]
    actual = remove_repeated_substrings(
        support.with_conflicting_columns(table(spark, rows))
    ).collect()
    assert support.preserves_conflicting_columns(actual)
    assert to_sorted_tuples(
        (*r[:2], r.removed_paragraphs, r.removed_passages) for r in actual
    ) == to_sorted_tuples(
        [
            *((*row, 0, 0) for row in unchanged_rows),
            (2, f"{prefix} é {suffix}", 0, 1),
            (None, "", 1, 0),
        ]
    )
