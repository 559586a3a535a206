"""Pack documents into training sequences with sum-of-squares bin packing.

Each sequence is a bin, and a histogram counts the open bins at each fill level. Each document is
placed at the level that minimizes the sum of squared counts, which keeps gaps of all sizes
available. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

The algorithm is sequential, so documents are hash-partitioned into shards (*lanes*) that are packed
independently. This single shuffle also randomizes document order and makes the result reproducible
on any cluster.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import ID, TEXT
from skipcast.llm.tokenizing import ID_TYPE, TextEncoder

_ID_BYTES = ID_TYPE.itemsize
_LANE_BITS = 32
_TOKENS_PER_BATCH = 1_000_000
# Limit on open bins per lane, after which they are flushed early. Only a very large number of
# identical rows reaches it.
_MAX_OPEN_WINDOWS = 8192
_NUMERIC_COLUMNS = (ID, "start", "length", "doc_tokens", "sequence_id", "offset")


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> DocumentPiece:
        """Slice this piece from token ``begin`` to ``end`` (exclusive)."""
        ids = self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        return DocumentPiece(self.doc_id, self.doc_tokens, self.start + begin, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.002,
    lane_documents: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and token ``ids`` as little-endian 32-bit integers.
    Each token belongs to exactly one piece, and a sequence holds at most ``capacity`` contiguous
    tokens. Sequence ids are unique but not consecutive.

    A document is split if it exceeds ``capacity``, or when its lane is flushed while the lane's
    padding fraction exceeds ``max_padding``; set ``max_padding=1`` to disable the latter. Null or
    empty text produces only ``end_id``. Duplicate rows and rows with a null id are also packed.
    """
    if capacity < 1 or lane_documents < 1:
        raise ValueError("capacity and lane_documents must be positive")
    spark = docs.sparkSession
    num_lanes = max(math.ceil(docs.count() / lane_documents), 1)
    num_partitions = min(num_lanes, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pack_partition = partial(
        _pack_lanes,
        encoder=TextEncoder.load(spark, tokenizer_path),
        ending=np.array([end_id], ID_TYPE).tobytes(),
        capacity=capacity,
        max_padding=max_padding,
    )
    return (
        docs.select(
            F.col(ID).cast("bigint"),
            TEXT,
            F.xxhash64(F.lit(seed), ID, TEXT).alias("draw"),
        )
        .withColumn("lane", F.pmod("draw", F.lit(num_lanes)).cast("int"))
        .repartitionById(num_partitions, "lane")
        .sortWithinPartitions("lane", "draw", ID)
        .mapInArrow(
            pack_partition,
            ", ".join(
                [*(f"`{name}` bigint" for name in _NUMERIC_COLUMNS), "ids binary"]
            ),
        )
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one training-ready row per sequence.

    Returns ``sequence_id``, the token count (``tokens``), the ``doc_ids`` and ``offsets`` of the
    pieces, and ``ids``. ``ids`` is padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", ID, "ids"))).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        capacity - F.col("tokens")
    )
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col(f"pieces.{ID}").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            token_ids, F.unhex(F.repeat(F.lit(pad_hex), pad_length.cast("int")))
        ).alias("ids"),
    )


def best_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level where adding ``length`` tokens minimizes the sum of squared ``counts``.

    Level 0 opens a new bin. Empty and full bins are not counted, so the first and last counts
    are 0. Ties go to the highest fill level.
    """
    num_levels = len(counts) - length
    cost_delta = 2 * (counts[length:] - counts[:num_levels]) + 2
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][counts[1:num_levels] == 0] = np.iinfo(cost_delta.dtype).max
    return num_levels - 1 - int(cost_delta[::-1].argmin())


def pack_lane(
    documents: Iterable[DocumentPiece], capacity: int, max_padding: float
) -> Iterator[list[DocumentPiece]]:
    """Pack documents in input order, keeping only the open bins in memory."""
    counts = np.zeros(capacity + 1, np.int32)
    bins_by_level = defaultdict(list)
    num_tokens = 0

    def flush_bins() -> Iterator[list[DocumentPiece]]:
        bins = deque(
            bin_ for level in sorted(bins_by_level) for bin_ in bins_by_level.pop(level)
        )
        counts[:] = 0
        return _close_windows(bins, capacity, max_padding, num_tokens)

    for document in documents:
        if counts.sum() >= _MAX_OPEN_WINDOWS:
            yield from flush_bins()
            num_tokens = 0
        num_tokens += document.length
        for begin in range(0, document.length, capacity):
            piece = document.part(begin, begin + capacity)
            level = best_fill_level(counts, piece.length)
            bin_ = [*bins_by_level[level].pop(), piece] if level else [piece]
            counts[level] -= level > 0
            level += piece.length
            if level == capacity:
                yield bin_
            else:
                bins_by_level[level].append(bin_)
                counts[level] += 1
    yield from flush_bins()


def _close_windows(
    bins: deque[list[DocumentPiece]], capacity: int, max_padding: float, num_tokens: int
) -> Iterator[list[DocumentPiece]]:
    """Flush the bins, redistributing the emptiest into the largest gaps while padding exceeds
    ``max_padding``. This order saves the most padding per document split."""

    def free_space(bin_: list[DocumentPiece]) -> int:
        return capacity - sum(piece.length for piece in bin_)

    padding = sum(map(free_space, bins))
    while padding >= capacity and padding > max_padding * (num_tokens + padding):
        padding -= capacity
        for piece in bins.popleft():
            while piece.length:
                available = free_space(bins[0])
                bins[0].append(piece.part(0, available))
                if piece.length >= available:
                    yield bins.popleft()
                piece = piece.part(available, piece.length)
    yield from bins


def _pack_lanes(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    ending: bytes,
    capacity: int,
    max_padding: float,
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[tuple[int, DocumentPiece]]:
        for batch in batches:
            columns = (
                batch["lane"].to_pylist(),
                batch[ID].to_pylist(),
                encoder.encode(batch[TEXT]),
            )
            for lane, doc_id, ids in zip(*columns, strict=True):
                yield lane, DocumentPiece(
                    doc_id, len(ids) // _ID_BYTES + 1, 0, ids + ending
                )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        *numeric_columns, ids = zip(*rows, strict=True)
        columns = [
            *(pa.array(values, pa.int64()) for values in numeric_columns),
            pa.array(ids),
        ]
        return pa.record_batch(columns, names=[*_NUMERIC_COLUMNS, "ids"])

    rows, buffered_tokens = [], 0
    for lane, lane_docs in groupby(tokenize_documents(), key=lambda item: item[0]):
        sequences = pack_lane((piece for _, piece in lane_docs), capacity, max_padding)
        for sequence_id, sequence in enumerate(sequences, lane << _LANE_BITS):
            offset = 0
            for piece in sequence:
                metadata = (piece.doc_id, piece.start, piece.length, piece.doc_tokens)
                rows.append((*metadata, sequence_id, offset, piece.ids))
                offset += piece.length
            buffered_tokens += offset
            if buffered_tokens >= _TOKENS_PER_BATCH:
                yield to_record_batch(rows)
                rows, buffered_tokens = [], 0
    if rows:
        yield to_record_batch(rows)
