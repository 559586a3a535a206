"""Deduplicate blocks of lines with content-defined chunking, using only Spark SQL.

A rolling hash over the last few line hashes determines the chunk boundaries, so a repeated block
produces the same interior chunks regardless of its position. Chunk hashes identify duplicate
candidates, and only the candidates' text is shuffled for a byte-exact comparison.
Adjacent line pairs are compared in the same way to catch duplicates that no whole chunk covers:
short blocks and the edges of long ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import (
    KEY,
    POSITION,
    POSITIONS,
    TEXT,
    attach,
    key_columns,
    find_duplicate_positions,
    filter_duplicated,
)
from skipcast.llm.expressions import index_range, let, size_or_zero
from skipcast.runtime.storage import stage

_NON_BLANK = r"\S"
_TWO_NON_BLANK_LINES = r"^\s*+\S[^\n]*+\n\s*+\S"


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings that control content-defined chunk boundaries.

    A line is a boundary candidate if the rolling hash of the ``window`` lines ending at it is a
    multiple of ``divisor``. A chunk ends at a candidate preceded by ``min_lines - 1``
    non-candidates, unless fewer than ``min_lines`` lines would remain. The defaults give about four
    lines per chunk.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2

    def __post_init__(self) -> None:
        if self.window < 1 or self.divisor < 2 or self.min_lines < 2:
            raise ValueError("Need window >= 1, divisor >= 2 and min_lines >= 2")

    def chunks(self, text: Column) -> Column:
        """Split text into chunks. Joining them with newlines restores the original text."""

        def chunk_lines(lines: Column) -> Column:
            return F.transform(self.spans(lines), lambda span: _span_text(lines, span))

        return let(F.split(text, "\n"), chunk_lines)

    def spans(self, lines: Column) -> Column:
        """Return the ``start`` and exclusive ``end`` line index of each chunk."""

        def build_spans(bounds: Column) -> Column:
            indices = index_range(F.array_size(bounds) - 1)
            return F.transform(
                indices, lambda i: _span(bounds[i], bounds[i + 1], is_chunk=True)
            )

        flags = let(F.transform(lines, lambda line: F.xxhash64(line)), self._marks)
        return let(let(flags, self._bounds), build_spans)

    def _marks(self, hashes: Column) -> Column:
        """Flag boundary candidates with a cyclic polynomial hash (Buzhash): the XOR of the line
        hashes in the window, each rotated by its distance from the current line."""

        def is_candidate(line_hash: Column, index: Column) -> Column:
            rolling_hash = line_hash
            for lag in range(1, self.window):
                prev_hash = F.coalesce(F.get(hashes, index - lag), F.lit(0))
                rotated = F.shiftleft(prev_hash, lag).bitwiseOR(
                    F.shiftrightunsigned(prev_hash, 64 - lag)
                )
                rolling_hash = rolling_hash.bitwiseXOR(rotated)
            return rolling_hash % self.divisor == 0

        return F.transform(hashes, is_candidate)

    def _bounds(self, flags: Column) -> Column:
        """Return the start index of each chunk, followed by the total line count."""
        num_lines = F.array_size(flags)

        def is_chunk_start(index: Column) -> Column:
            unflagged_checks = [
                ~F.get(flags, index - lag) for lag in range(2, self.min_lines + 1)
            ]
            meets_min_size = index.between(self.min_lines, num_lines - self.min_lines)
            return reduce(
                lambda a, b: a & b,
                unflagged_checks,
                meets_min_size & F.get(flags, index - 1),
            )

        return F.concat(
            F.array(F.lit(0)),
            F.filter(index_range(num_lines), is_chunk_start),
            F.array(num_lines),
        )


def remove_repeated_blocks(
    docs: DataFrame,
    chunking: ChunkingSettings | None = None,
    *,
    with_counts: bool = True,
) -> DataFrame:
    """Remove from ``text`` each block of lines with an exact match starting earlier in the corpus.

    Every duplicate block with at least two non-blank lines is found, regardless of chunk
    boundaries. Surrounding blank lines are removed only as part of a duplicate chunk.
    ``with_counts`` adds ``removed_chunks`` (whole chunks only), ``removed_bytes`` and
    ``removed_lines``. Ordering, nulls, empty texts and duplicate rows are handled as in
    ``remove_repeated_chunks``.
    """
    chunking = chunking or ChunkingSettings()
    all_lines = F.split(TEXT, "\n")

    def extract_blocks(lines: Column) -> Column:
        def build_block(span: Column) -> Column:
            return F.struct(
                span.alias(POSITION), _span_text(lines, span).alias("block")
            )

        return F.transform(
            F.concat(chunking.spans(lines), _line_pair_spans(lines)), build_block
        )

    is_chunk = F.col(POSITION)["is_chunk"]
    occurrences = (
        docs.select(F.struct(*key_columns()).alias("key"), TEXT)
        .select("key", F.inline(let(all_lines, extract_blocks)))
        .filter(F.col("block").rlike(_TWO_NON_BLANK_LINES))
        .select("key.*", POSITION, "block", F.xxhash64("block", is_chunk).alias("hash"))
    )
    candidates = filter_duplicated(occurrences, "hash", [*KEY, POSITION])
    removals = find_duplicate_positions(
        stage(candidates, "line-blocks"), ["hash", "block"]
    )
    line_indices = F.transform(
        POSITIONS, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    removals = removals.select(
        *KEY,
        F.array_distinct(F.flatten(line_indices)).alias("lines"),
        F.array_size(F.filter(POSITIONS, lambda span: span["is_chunk"])).alias(
            "chunks"
        ),
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_kept_lines(lines: Column) -> Column:
            kept_indices = F.array_except(
                index_range(F.array_size(lines)), removal["lines"]
            )
            return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

        text = F.when(removal.isNull(), F.col(TEXT)).otherwise(
            let(all_lines, join_kept_lines)
        )
        counts = {
            "removed_chunks": F.zeroifnull(removal["chunks"]),
            "removed_bytes": F.zeroifnull(F.octet_length(TEXT) - F.octet_length(text)),
            "removed_lines": size_or_zero(removal["lines"]),
        }
        return {TEXT: text, **(counts if with_counts else {})}

    return attach(docs, removals, build_output_columns)


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingSettings | None = None,
    *,
    with_counts: bool = True,
) -> DataFrame:
    """Remove from ``text`` each chunk that exactly duplicates an earlier chunk in the corpus.

    ``with_counts`` adds ``removed_chunks`` and ``removed_bytes``. The first occurrence in the
    document with the smallest id is kept, with null ids sorted last. Only chunks with at least two
    non-blank lines are removed, so single-line, null and empty texts are unchanged. A fully
    duplicated document keeps its row with empty text. Rows with the same id and text count as one
    document and are not deduplicated against each other.
    """
    chunks = (chunking or ChunkingSettings()).chunks(F.col(TEXT))
    occurrences = (
        docs.select(F.struct(*key_columns()).alias("key"), TEXT)
        .select("key", F.posexplode(chunks).alias(POSITION, "chunk"))
        .filter(F.col("chunk").rlike(_TWO_NON_BLANK_LINES))
        .select("key.*", POSITION, "chunk", F.xxhash64("chunk").alias("hash"))
    )
    candidates = filter_duplicated(occurrences, "hash", [*KEY, POSITION])
    removals = find_duplicate_positions(
        stage(candidates, "line-chunks"), ["hash", "chunk"]
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_kept_chunks(doc_chunks: Column) -> Column:
            kept_indices = F.array_except(
                index_range(F.array_size(doc_chunks)), removal[POSITIONS]
            )
            return F.array_join(
                F.transform(kept_indices, lambda i: doc_chunks[i]), "\n"
            )

        text = F.when(removal.isNull(), F.col(TEXT)).otherwise(
            let(chunks, join_kept_chunks)
        )
        counts = {
            "removed_chunks": size_or_zero(removal[POSITIONS]),
            "removed_bytes": F.coalesce(
                F.octet_length(TEXT) - F.octet_length(text), F.lit(0)
            ),
        }
        return {TEXT: text, **(counts if with_counts else {})}

    return attach(docs, removals, build_output_columns)


def _line_pair_spans(lines: Column) -> Column:
    """Return the span from each non-blank line through the next non-blank line."""

    def build_spans(non_blank: Column) -> Column:
        indices = index_range(F.array_size(non_blank) - 1)
        return F.transform(indices, lambda i: _span(non_blank[i], non_blank[i + 1] + 1))

    return let(
        F.filter(
            index_range(F.array_size(lines)), lambda i: lines[i].rlike(_NON_BLANK)
        ),
        build_spans,
    )


def _span(start: Column, end: Column, is_chunk: bool = False) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), F.lit(is_chunk).alias("is_chunk")
    )


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(
        F.slice(lines, span["start"] + 1, span["end"] - span["start"]), "\n"
    )
