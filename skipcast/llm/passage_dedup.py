"""Remove long duplicate passages from otherwise different paragraphs.

These paragraphs fall below the paragraph similarity threshold, so passages need a separate MinHash
pass. Each sliding window of words is fingerprinted by its minimum shingle hash, or *anchor*.
Consecutive windows tend to share an anchor and form a *run* (the ``stretches`` column), so there
are few anchors. Identical runs are collapsed first, and only windows whose anchor appears in
different runs are then compared individually.
See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.arrays import (
    to_list_array,
    split_lowercase_words,
    odd_multipliers,
    iter_utf8_texts,
    hash_words,
)
from skipcast.llm.documents import (
    KEY,
    POSITION,
    POSITIONS,
    TEXT,
    attach,
    first_occurrence,
    key_columns,
    find_duplicate_positions,
    positions_except,
    unique_column_name,
    filter_duplicated,
)
from skipcast.llm.expressions import let, size_or_zero
from skipcast.llm.paragraph_dedup import find_repeated_paragraphs
from skipcast.runtime.storage import stage

# Shingle length as a fraction of the window length. Longer shingles produce fewer coincidental
# matches; shorter ones produce fewer anchors.
_SHINGLE_FRACTION = 0.4
_WORD = re.compile(rb"\S+")


def remove_repeated_substrings(
    docs: DataFrame, *, passage_words: int = 50, **paragraph_settings: float
) -> DataFrame:
    """Apply ``remove_repeated_paragraphs`` and ``remove_repeated_passages`` in a single step.

    Both search the original text, so removals by one cannot hide duplicates from the other.
    Passages entirely within removed paragraphs are not counted in ``removed_passages``.
    """
    passages = _find_repeated_spans(docs, passage_words)
    paragraphs = find_repeated_paragraphs(docs, **paragraph_settings)
    return _apply_removals(docs, passages.join(paragraphs, list(KEY), "full"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` passages of at least ``min_words`` words found in an earlier document.

    Adds ``removed_passages``. Matching is exhaustive and ignores whitespace and ASCII case.
    Documents are ordered by id, with null ids last. Null, empty and short texts are unchanged, and
    a document that becomes empty keeps its row. Rows with the same id and text count as one
    document.
    """
    return _apply_removals(docs, _find_repeated_spans(docs, min_words))


def _find_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``KEY``, the word ``spans`` found in an earlier document. Spans may overlap."""
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    multipliers = odd_multipliers(max(int(min_words * _SHINGLE_FRACTION), 1), seed=0)
    doc_runs = docs.select(
        *key_columns(), _anchor_runs(min_words, multipliers).alias("stretches")
    )
    runs = stage(doc_runs, "stretches").select(*KEY, F.inline("stretches"))
    candidate_runs = stage(
        filter_duplicated(runs, "anchor", KEY)
        .groupBy(*KEY, "anchor", "digest")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(POSITION)),
        "recurring-stretches",
    )
    first_runs = candidate_runs.groupBy("anchor", "digest").agg(
        first_occurrence().alias("first")
    )
    first_runs = stage(first_runs.select("anchor", "first.*"), "first-stretches")
    duplicate_runs = positions_except(candidate_runs, first_runs).select(
        *KEY, F.flatten(POSITIONS).alias("spans")
    )

    colliding_runs = filter_duplicated(first_runs, "anchor", KEY)
    doc_anchors = colliding_runs.groupBy(*KEY).agg(
        F.collect_set("anchor").alias("anchors")
    )
    temp_col = unique_column_name(docs, "_passages")
    candidate_docs = attach(
        docs, doc_anchors, lambda row: {temp_col: row["anchors"]}
    ).filter(F.isnotnull(temp_col))
    doc_windows = candidate_docs.select(
        *key_columns(),
        _anchored_windows(temp_col, min_words, multipliers).alias("windows"),
    )
    windows = stage(doc_windows, "windows").select(*KEY, F.inline("windows"))
    spans = let(
        F.sort_array(F.flatten(POSITIONS)),
        lambda starts: _window_spans(starts, min_words),
    )
    duplicates = duplicate_runs.union(
        find_duplicate_positions(windows, ["digest"]).select(*KEY, spans)
    )
    return duplicates.groupBy(*KEY).agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _window_spans(starts: Column, min_words: int) -> Column:
    """Merge consecutive windows into word spans, given their sorted ``starts``."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            starts, lambda start, i: ~F.get(starts, i + step).eqNullSafe(start + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + min_words).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove and count the word ``spans``, and the lines at ``POSITIONS`` if that column exists."""
    temp_col = unique_column_name(docs, "_passages")
    has_lines = POSITIONS in removals.columns

    def build_output_columns(removal: Column) -> dict[str, Column]:
        lines = removal[POSITIONS] if has_lines else F.lit(None).cast("array<int>")
        counts = {"removed_paragraphs": size_or_zero(lines)} if has_lines else {}
        return {temp_col: _remove_lines_and_spans(lines, removal["spans"]), **counts}

    result_columns = {
        TEXT: F.coalesce(F.col(temp_col)[TEXT], TEXT),
        "removed_passages": F.zeroifnull(F.col(temp_col)["passages"]),
    }
    return (
        attach(docs, removals, build_output_columns)
        .withColumns(result_columns)
        .drop(temp_col)
    )


def _window_anchors(
    words: list[bytes], min_words: int, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each window's minimum shingle hash by repeatedly doubling the range covered."""
    if len(words) < min_words:
        return np.empty(0, np.int64)
    minima = np.correlate(hash_words(words), multipliers).view(np.int64)
    covered = 1
    shingles_per_window = min_words - len(multipliers) + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _anchor_runs(min_words: int, multipliers: np.ndarray) -> Column:
    """Return the word span and ``digest`` of each run of windows that share an ``anchor``."""

    def extract_runs(
        text: bytes,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        words = split_lowercase_words(text)
        anchors = _window_anchors(words, min_words, multipliers)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        starts = bounds[:-1]
        ends = bounds[1:] + (min_words - 1)
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        digests = [
            xxhash.xxh3_128_digest(b" ".join(words[start:end])) for start, end in spans
        ]
        return anchors[starts], starts, ends, pa.array(digests, pa.binary())

    @F.arrow_udf("array<struct<anchor: bigint, start: int, end: int, digest: binary>>")
    def anchor_runs(texts: pa.Array) -> pa.Array:
        *numeric_fields, digests = zip(
            *map(extract_runs, iter_utf8_texts(texts)), strict=True
        )
        fields = [*map(np.concatenate, numeric_fields), pa.concat_arrays(digests)]
        runs = pa.StructArray.from_arrays(fields, ["anchor", "start", "end", "digest"])
        return to_list_array(runs, list(map(len, digests)))

    return anchor_runs(TEXT)


def _anchored_windows(
    anchors_col: str, min_words: int, multipliers: np.ndarray
) -> Column:
    """Return the digest and start indices of each distinct window anchored in ``anchors_col``."""
    window_type = pa.struct([("digest", pa.binary()), (POSITION, pa.list_(pa.int32()))])

    def extract_windows(text: bytes, anchors: pa.ListScalar) -> pa.Array:
        words = split_lowercase_words(text)
        is_candidate = np.isin(
            _window_anchors(words, min_words, multipliers), anchors.values.to_numpy()
        )
        starts = defaultdict(list)
        for start in np.flatnonzero(is_candidate).tolist():
            starts[
                xxhash.xxh3_128_digest(b" ".join(words[start : start + min_words]))
            ] += [start]
        return pa.array([list(starts.items())], pa.list_(window_type))

    @F.arrow_udf(f"array<struct<digest: binary, {POSITION}: array<int>>>")
    def anchored_windows(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(extract_windows, iter_utf8_texts(texts), anchors))
        )

    return anchored_windows(TEXT, anchors_col)


def _remove_lines_and_spans(lines: Column, spans: Column) -> Column:
    """Remove the given lines and word spans, both indexed against the original text. Return the
    cleaned text and the number of passages removed from the remaining lines."""
    result_type = pa.struct([(TEXT, pa.string()), ("passages", pa.int32())])

    def clean_document(
        text: bytes, line_indices: pa.ListScalar, word_spans: pa.ListScalar
    ) -> tuple[str | None, int]:
        if not line_indices.is_valid and not word_spans.is_valid:
            return None, 0
        text_lines = text.split(b"\n")
        word_counts = [len(line.split()) for line in text_lines]
        keep_line = np.ones(len(text_lines), bool)
        drop_word = np.zeros(sum(word_counts), bool)
        keep_line[line_indices.as_py() or []] = False
        for span in word_spans.as_py() or []:
            drop_word[span["start"] : span["end"]] = True
        kept_text = b"\n".join(compress(text_lines, keep_line))
        cleaned, num_passages = _remove_words(
            kept_text, drop_word[np.repeat(keep_line, word_counts)]
        )
        return cleaned.decode(errors="replace"), num_passages

    @F.arrow_udf(f"{TEXT} string, passages int")
    def remove_duplicates(
        texts: pa.Array, line_indices: pa.Array, word_spans: pa.Array
    ) -> pa.Array:
        results = map(clean_document, iter_utf8_texts(texts), line_indices, word_spans)
        return pa.array(list(results), result_type)

    return remove_duplicates(
        F.when(lines.isNotNull() | spans.isNotNull(), F.col(TEXT)), lines, spans
    )


def _remove_words(text: bytes, drop_word: np.ndarray) -> tuple[bytes, int]:
    """Return the text without the flagged words, and the number of contiguous runs removed."""
    if not drop_word.any():
        return text, 0
    runs = np.flatnonzero(np.diff(drop_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    spans = [word.span() for word in _WORD.finditer(text)]
    kept_segments, position = [], 0
    for start, end in runs:
        kept_segments.append(text[position : spans[start - 1][1] if start else 0])
        position = (
            spans[end][0] if not start and end < len(spans) else spans[end - 1][1]
        )
    return b"".join([*kept_segments, text[position:]]), len(runs)
