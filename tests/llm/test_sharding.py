"""Tests for size balance, locality and slot assignment in k-d tree sharding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest

from skipcast.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, year double, source string"


def group_by_shard(manifest_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in manifest_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_are_balanced_despite_source_and_text_skew(spark):
    rng, rows = random.Random(13), []
    for doc_id in range(3000):
        seed = "hot" if doc_id % 3 == 0 else doc_id % 1700
        text = random_text(seed, random.Random(seed).randrange(1, 30))
        year = rng.choice([None, float("nan"), 2020.0, 2020.0, rng.uniform(1990, 2020)])
        rows.append(
            (doc_id, text, year, rng.choice(["big", "big", None, f"s{doc_id % 7}"]))
        )
    docs_df = table(spark, rows, SCHEMA)
    shards = group_by_shard(assign_shards(docs_df, ["year", "source"], shards=7))
    sizes = [sum(row.size for row in shards[shard]) for shard in range(7)]
    assert max(sizes) < 1.02 * min(sizes)

    assignments = {
        row.doc_id: row for shard_rows in shards.values() for row in shard_rows
    }
    shards_by_text = defaultdict(set)
    for doc_id, text, *_ in rows:
        shards_by_text[text].add(assignments[doc_id].shard)
    assert len(shards_by_text.pop(rows[0][1])) > 1 and all(
        len(shard_ids) == 1 for shard_ids in shards_by_text.values()
    )
    repartitioned_manifest_df = assign_shards(
        docs_df.repartition(3), ["year", "source"], shards=7
    )
    assert to_sorted_tuples(repartitioned_manifest_df.collect()) == to_sorted_tuples(
        assignments.values()
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    lengths = 40 * [292] + 120 * [92]
    rows = [
        (doc_id, str(doc_id).ljust(length), float(doc_id), "s")
        for doc_id, length in enumerate(lengths)
    ]
    manifest_df = assign_shards(
        table(spark, rows, SCHEMA), ["source", "year"], target_bytes=6000
    )
    shards = group_by_shard(manifest_df)
    assert [
        sorted(row.doc_id for row in shards[shard]) for shard in range(len(shards))
    ] == [list(range(*bounds)) for bounds in pairwise([0, 20, 40, 100, 160])]


def test_edge_case_rows_appear_in_manifest_and_output(spark, tmp_path):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    manifest_df = assign_shards(docs_df, ["doc_id"], shards=24)
    manifest_rows = [
        row for rows in group_by_shard(manifest_df).values() for row in rows
    ]
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    ]
    assert to_sorted_tuples(row[:3] for row in manifest_rows) == to_sorted_tuples(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(
        written_df.drop("shard", "slot").collect()
    ) == to_sorted_tuples(docs_df.collect())
    assert to_sorted_tuples(
        written_df.select("doc_id", "shard", "slot").collect()
    ) == to_sorted_tuples((row.doc_id, row.shard, row.slot) for row in manifest_rows)


def test_shard_count_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(table(spark, []), [], shards=2, target_bytes=10)
