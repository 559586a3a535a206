"""Tests for content-defined chunking of lines and for chunk and block deduplication."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skipcast.llm import queries
from skipcast.llm.line_dedup import (
    ChunkingSettings,
    remove_repeated_blocks,
    remove_repeated_chunks,
)
from skipcast.queries.dataset import path
from tests.llm import support
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import force_large_data_strategies


def make_lines(seed: object, num_lines: int) -> list[str]:
    return [random_text((seed, i), 5) for i in range(num_lines)]


def collect_chunks(spark, rows, chunking: ChunkingSettings) -> dict[int, list[str]]:
    return dict(
        table(spark, rows).select("doc_id", chunking.chunks(F.col("text"))).collect()
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(window=3, divisor=4, min_lines=3)]
)
def test_chunking_is_lossless_and_shift_resistant(spark, chunking):
    block = make_lines("block", 200)
    rows = [
        (shift, "\n".join(make_lines(shift, shift) + block + [""]))
        for shift in range(5)
    ]
    chunks = collect_chunks(spark, rows, chunking)
    for doc_id, text in rows:
        assert "\n".join(chunks[doc_id]) == text
        assert (
            min(chunk.count("\n") + 1 for chunk in chunks[doc_id]) >= chunking.min_lines
        )
        assert len(chunks[doc_id]) > 10 and {*chunks[0][2:]} <= {*chunks[doc_id]}


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng = random.Random(7)
    blocks = [make_lines(seed, rng.randrange(2, 25)) for seed in range(6)]
    rows = []
    for doc_id in range(40):
        num_parts = rng.randrange(1, 4)
        parts = [
            rng.choice([*blocks, make_lines((doc_id, part), 3)])
            for part in range(num_parts)
        ]
        rows.append((doc_id, "\n".join(sum(parts, []))))
    seen, expected = set(), []
    for doc_id, chunks in sorted(
        collect_chunks(spark, rows, ChunkingSettings()).items()
    ):
        retained_chunks = [
            chunk for chunk in dict.fromkeys(chunks) if chunk not in seen
        ]
        seen.update(retained_chunks)
        text = "\n".join(retained_chunks)
        expected.append(
            (
                doc_id,
                text,
                len(chunks) - len(retained_chunks),
                len(rows[doc_id][1]) - len(text),
            )
        )
    assert sum(row[2] for row in expected) > 50

    assert to_sorted_tuples(
        remove_repeated_chunks(table(spark, rows)).collect()
    ) == to_sorted_tuples(expected)
    with force_large_data_strategies(spark):
        assert to_sorted_tuples(
            remove_repeated_chunks(table(spark, rows)).collect()
        ) == to_sorted_tuples(expected)


def test_removes_entire_duplicate_blocks_regardless_of_chunk_boundaries(
    spark, tmp_path
):
    blocks = [make_lines(("block", size), size) for size in range(2, 10)] + [
        ["left", "", "right"]
    ]
    rows, expected = [], []
    for doc_id, block in enumerate(blocks * 4):
        prefix = make_lines(("before", doc_id), doc_id % 3 + 1)
        suffix = [*make_lines(("after", doc_id), 2), "menu"]
        rows.append((doc_id, "\n".join(prefix + block + suffix)))
        retained_lines = block if doc_id < len(blocks) else []
        expected.append(
            (
                doc_id,
                "\n".join(prefix + retained_lines + suffix),
                len(block) - len(retained_lines),
            )
        )
    table(spark, rows).write.parquet(path(str(tmp_path), queries.DOCUMENTS))

    actual = queries.deduplicated_lines(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        row[:2] for row in expected
    )
    with force_large_data_strategies(spark):
        actual = remove_repeated_blocks(table(spark, rows))
        assert to_sorted_tuples(
            actual.select("doc_id", "text", "removed_lines").collect()
        ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("remove", [remove_repeated_chunks, remove_repeated_blocks])
def test_preserves_single_lines_and_inexact_matches(spark, remove):
    rows = [
        (1, "menu\n\n"),
        (2, "menu\n\n"),
        (3, "a b\nc d"),
        (4, "a b\nc D"),
        (5, "a b\nc d"),
    ]
    result_df = remove(table(spark, rows), with_counts=False)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [*rows[:4], (5, "")]
    )


@pytest.mark.parametrize("remove", [remove_repeated_chunks, remove_repeated_blocks])
def test_preserves_edge_cases_and_edits_rows_with_same_id_independently(spark, remove):
    duplicate_text = "first line\nsecond line"
    rows = [*make_edge_case_documents(), (1, duplicate_text)]
    docs_df = support.with_conflicting_columns(
        table(spark, [*rows, (906, duplicate_text), (None, duplicate_text)])
    )
    actual = remove(docs_df).collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(
        [*rows, (906, ""), (None, "")]
    )
    assert support.preserves_conflicting_columns(actual)
