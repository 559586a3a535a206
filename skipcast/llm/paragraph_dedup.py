"""Remove duplicate and near-duplicate paragraphs with MinHash LSH.

Exact duplicates are collapsed first. Distinct paragraphs are joined on the bands of their MinHash
signatures, candidate pairs are verified by exact Jaccard similarity, and only the first occurrence
in each connected component is kept. See Broder, "On the Resemblance and Containment of Documents"
(1997).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.arrays import (
    split_by_bytes,
    to_list_array,
    split_lowercase_words,
    odd_multipliers,
    intersection_sizes,
    iter_utf8_texts,
    hash_words,
)
from skipcast.llm.buckets import BUCKETS, BLOCK_ROWS, BucketCollisions
from skipcast.llm.components import NODE, ROOT
from skipcast.llm.documents import (
    KEY,
    POSITION,
    POSITIONS,
    ROW_COUNT,
    TEXT,
    attach,
    first_occurrence,
    salted_join_groups,
    key_columns,
    positions_except,
)
from skipcast.llm.expressions import index_range, let, size_or_zero
from skipcast.runtime.storage import materialize, stage

# When sizing comparison tiles, a paragraph is weighted as one row per this many bytes.
_BYTES_PER_ROW = 4096
# Small enough for a batch's shingle hashes to fit in the CPU cache.
_BYTES_PER_BATCH = 200_000
_SHINGLE_SEED, _PERMUTATION_SEED, _BAND_SEED = range(3)


@dataclass(frozen=True)
class MinHashBanding:
    """LSH parameters that split a MinHash signature into ``bands`` bands of ``rows`` values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> MinHashBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("Need 0 < threshold <= 1 and 0 < recall < 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def remove_repeated_paragraphs(
    docs: DataFrame, *, for_reuse: bool = False, **settings: float
) -> DataFrame:
    """Remove the duplicates found by ``find_repeated_paragraphs`` from ``text``.

    Adds ``removed_paragraphs``. Null and empty texts are unchanged, and a document that becomes
    empty keeps its row. Rows with the same id and text count as one document and are not
    deduplicated against each other. Set ``for_reuse`` if the result will be read several times.
    """
    removals = find_repeated_paragraphs(docs, **settings)
    return attach(docs, removals, _paragraph_removal_columns, for_reuse=for_reuse)


def find_repeated_paragraphs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    max_hashes: int = 64,
    piece_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return, per document ``KEY``, the ``POSITIONS`` of lines that duplicate an earlier paragraph.

    A paragraph is any non-blank line, regardless of length. Paragraphs match if the Jaccard
    similarity of their word shingles is at least ``threshold``; one shorter than a shingle matches
    only paragraphs with the same words. Pairs exactly at the threshold are found with probability
    ``recall``, more similar pairs almost always, and exact duplicates always. Each connected
    component keeps its first occurrence in the document with the smallest id; null ids sort last.
    """
    banding = MinHashBanding.tuned(threshold, recall, max_hashes)
    paragraphs = (
        docs.select(F.struct(*key_columns()).alias("key"), TEXT)
        .select("key", F.posexplode(F.split(TEXT, "\n")).alias(POSITION, "paragraph"))
        .filter(F.col("paragraph").rlike(r"\S"))
        .select(
            "key.*", POSITION, "paragraph", F.unhex(F.md5("paragraph")).alias("digest")
        )
    )
    with_band_keys = paragraphs.withColumns(
        {
            BUCKETS: _band_keys(F.col("paragraph"), shingle_words, banding),
            "weight": F.ceil(F.octet_length("paragraph") / _BYTES_PER_ROW),
        }
    )
    distinct = with_band_keys.groupBy("digest").agg(
        first_occurrence().alias("first"),
        F.count("*").alias(ROW_COUNT),
        *(F.first(name).alias(name) for name in (BUCKETS, "weight")),
    )
    distinct = stage(
        distinct.withColumn(NODE, F.monotonically_increasing_id()), "paragraphs"
    )
    collisions = BucketCollisions.among(distinct, piece_rows, F.col("weight"))

    colliding_nodes = collisions.members.select(
        NODE, F.lit(True).alias("collides")
    ).distinct()
    candidates = materialize(
        distinct.join(colliding_nodes, NODE, "left")
        .filter(F.col("collides") | (F.col(ROW_COUNT) > 1))
        .select("digest", NODE, ROW_COUNT, "first", "collides")
    )
    # Compute shingles for a colliding paragraph only in the first document that contains it.
    source = F.when(F.col("collides"), F.col("first")[KEY[0]]).alias("source")
    candidate_lookup = candidates.select("digest", NODE, ROW_COUNT, source)
    matched = salted_join_groups(paragraphs, candidate_lookup, "digest", KEY, "inner")
    is_source_doc = F.col("source") == F.col(KEY[0])
    shingles = _shingle_set(F.when(is_source_doc, F.col("paragraph")), shingle_words)
    occurrences = stage(
        matched.select(*KEY, POSITION, NODE, shingles.alias("shingles")), "suspects"
    )

    shingle_sets = (
        occurrences.filter(F.size("shingles") > 0)
        .select(NODE, "shingles")
        .dropDuplicates([NODE])
    )
    roots = collisions.components(
        lambda tiles: tiles.join(shingle_sets, NODE),
        partial(_meets_jaccard_threshold, threshold=threshold),
    )
    first_occurrences = (
        candidates.join(roots, NODE, "left")
        .groupBy(F.coalesce(ROOT, NODE))
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return positions_except(occurrences, first_occurrences)


def _paragraph_removal_columns(removal: Column) -> dict[str, Column]:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            index_range(F.array_size(lines)), removal[POSITIONS]
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    text = F.when(removal.isNull(), F.col(TEXT)).otherwise(
        let(F.split(TEXT, "\n"), join_kept_lines)
    )
    return {TEXT: text, "removed_paragraphs": size_or_zero(removal[POSITIONS])}


def _shingle_hashes(paragraph: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return one hash per shingle. Short or empty paragraphs are padded to a single shingle."""
    words = split_lowercase_words(paragraph)
    words += [b""] * (len(multipliers) - len(words))
    return np.correlate(hash_words(words), multipliers)


def _band_keys(
    paragraph: Column, shingle_words: int, banding: MinHashBanding
) -> Column:
    multipliers = odd_multipliers(shingle_words, _SHINGLE_SEED)
    permutations = odd_multipliers(banding.bands * banding.rows, _PERMUTATION_SEED)
    band_multipliers = odd_multipliers(len(permutations), _BAND_SEED)

    def compute_keys(paragraphs: pa.Array) -> np.ndarray:
        shingles = [
            _shingle_hashes(text, multipliers) for text in iter_utf8_texts(paragraphs)
        ]
        starts = np.cumsum([0, *map(len, shingles[:-1])])
        hashes = np.concatenate(shingles)
        minhashes = [
            np.minimum.reduceat(hashes * permutation, starts)
            for permutation in permutations
        ]
        return (
            (np.column_stack(minhashes) * band_multipliers)
            .reshape(-1, banding.rows)
            .sum(axis=1)
        )

    @F.arrow_udf("array<bigint>")
    def minhash_bands(paragraphs: pa.Array) -> pa.Array:
        keys = np.concatenate(
            [
                compute_keys(batch)
                for batch in split_by_bytes(paragraphs, _BYTES_PER_BATCH)
            ]
        )
        return to_list_array(
            keys.view(np.int64), np.full(len(paragraphs), banding.bands)
        )

    return minhash_bands(paragraph)


def _shingle_set(paragraph: Column, shingle_words: int) -> Column:
    """Return a paragraph's distinct shingle hashes, or an empty array if it is null."""
    multipliers = odd_multipliers(shingle_words, _SHINGLE_SEED)

    @F.arrow_udf("array<bigint>")
    def shingle_set(paragraphs: pa.Array) -> pa.Array:
        sets = [
            (
                np.unique(_shingle_hashes(text, multipliers))
                if text
                else np.empty(0, np.uint64)
            )
            for text in iter_utf8_texts(paragraphs)
        ]
        return to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets)))

    return shingle_set(paragraph)


def _meets_jaccard_threshold(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    left_sets = left["shingles"]
    right_sets = left_sets if left is right else right["shingles"]
    intersections = intersection_sizes(left_sets, right_sets)
    size_sums = np.add.outer(
        *(np.diff(sets.offsets.to_numpy()) for sets in (left_sets, right_sets))
    )
    return intersections / (size_sums - intersections) >= threshold
