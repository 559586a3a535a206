"""Near-duplicate document detection using SimHash and pigeonhole blocking.

Fingerprints that differ in at most ``d`` bits match in all but at most ``d`` blocks. Each
combination of all but ``d`` blocks is a join key, and candidate pairs are verified by Hamming
distance. See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.arrays import split_lowercase_words, iter_utf8_texts
from skipcast.llm.buckets import BUCKETS, BLOCK_ROWS, BucketCollisions
from skipcast.llm.components import NODE, ROOT
from skipcast.llm.documents import (
    ID,
    KEY,
    MAX_ID,
    TEXT,
    attach,
    key_columns,
    unique_column_name,
)
from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import materialize, materialize_with_metrics, stage

BITS = 64
HASH_SEED = 42

# Bit counts are summed as uint16, so cap the batch size to avoid overflow.
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, including duplicates. Text with fewer
    than ``shingle_words`` words forms one shingle. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(split_lowercase_words(text), shingle_words)
            for text in iter_utf8_texts(texts)
        ]
        return pa.array(values, pa.int64())

    return simhash(text)


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_blocks: int = 2,
    piece_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and no match is
    missed. Each connected component is identified by its smallest document id. Join keys span
    ``key_blocks`` blocks: higher values give longer keys, which suit larger corpora, but also more
    keys per fingerprint.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    Rows with a null id are also matched; a component containing only such rows has a null id.
    """
    rows = _assign_components(docs, shingle_words, max_distance, key_blocks, piece_rows)
    min_id = F.col("first")[KEY[0]]
    component_id = F.when(min_id == MAX_ID, F.col(ID)).otherwise(min_id)
    return rows.select(
        ID, F.col(NODE).alias("fingerprint"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_blocks: int = 2,
    piece_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each component from ``simhash_components``.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily. Null
    and blank texts share a component, so one of them is kept.
    """
    rows = _assign_components(docs, shingle_words, max_distance, key_blocks, piece_rows)
    keep_counts = (
        rows.filter("has_company")
        .groupBy(*KEY)
        .agg(F.count_if(F.struct(*KEY) == F.col("first")).alias("staying"))
        .filter(F.col("staying") != 1)
    )
    keep_counts, metrics = materialize_with_metrics(
        keep_counts, most=F.zeroifnull(F.max("staying"))
    )
    count_col = unique_column_name(docs, "_staying")
    joined = attach(
        docs,
        keep_counts,
        lambda match: {count_col: F.coalesce(match["staying"], F.lit(1))},
    )
    deduplicated = joined.filter(F.col(count_col) == 1)
    if metrics["most"] > 1:
        duplicates = joined.filter(F.col(count_col) > 1).select(
            *key_columns(), F.struct("*").alias("row")
        )
        deduplicated = deduplicated.union(
            duplicates.dropDuplicates(list(KEY)).select("row.*")
        )
    return deduplicated.drop(count_col)


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks; fingerprints within ``max_distance`` match under at least one."""
    num_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(
            f"Need 0 <= max_distance, 1 <= key_blocks and a sum of at most {BITS}"
        )
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    key_blocks: int,
    piece_rows: int,
) -> DataFrame:
    """Return each row's fingerprint (``node``), the smallest document key in its component
    (``first``), and whether the component contains other rows (``has_company``)."""
    masks = block_masks(max_distance, key_blocks)
    fingerprint_col = fingerprint(F.col(TEXT), shingle_words).alias(NODE)
    fingerprints = stage(
        docs.select(ID, *key_columns(), fingerprint_col), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy(NODE).agg(
            F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("rows")
        )
    )
    join_keys = [
        F.xxhash64(F.lit(mask), F.col(NODE).bitwiseAND(mask)) for mask in masks
    ]
    collisions = BucketCollisions.among(
        nodes.withColumn(BUCKETS, F.array(*join_keys)), piece_rows
    )
    roots = collisions.components(
        lambda tiles: tiles,
        partial(_within_hamming_distance, max_distance=max_distance),
    )

    duplicate_nodes = materialize(
        nodes.join(roots, NODE, "left")
        .filter(F.isnotnull(ROOT) | (F.col("rows") > 1))
        .select(NODE, F.coalesce(ROOT, NODE).alias(ROOT), "first")
    )
    min_keys = duplicate_nodes.groupBy(ROOT).agg(F.min("first").alias("first"))
    components = lookup(
        duplicate_nodes.drop("first"),
        min_keys,
        [ROOT],
        match_nulls=False,
        row_id=[NODE],
    )
    rows = lookup(
        fingerprints, components.drop(ROOT), [NODE], match_nulls=False, row_id=KEY
    )
    return rows.withColumns(
        {
            "has_company": F.isnotnull("first"),
            "first": F.coalesce("first", F.struct(*KEY)),
        }
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    num_shingles = len(shifted[-1])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        num_shingles,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _within_hamming_distance(
    left: pa.RecordBatch, right: pa.RecordBatch, max_distance: int
) -> np.ndarray:
    fingerprints = [batch[NODE].to_numpy().view(np.uint64) for batch in (left, right)]
    return np.bitwise_count(np.bitwise_xor.outer(*fingerprints)) <= max_distance
