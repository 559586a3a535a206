"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum number of cells in each dense incidence matrix built by ``intersection_sizes``.
_MAX_MATRIX_CELLS = 4_000_000


def split_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a batch of texts into chunks of about ``target_bytes``, keeping each text intact."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, offset + target_bytes, side="right")),
            start + 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate seeded random odd multipliers, each of which permutes the 64-bit integers."""
    return hash_words([b"%d:%d" % (seed, i) for i in range(count)]) | np.uint64(1)


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Group ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the integer sets in ``left`` and ``right``."""
    elements = [sets.flatten().to_numpy() for sets in (left, right)]
    sizes = [np.diff(sets.offsets.to_numpy()) for sets in (left, right)]
    if left is right:
        distinct, counts = np.unique(elements[0], return_counts=True)
        shared_elements = distinct[counts > 1]
    else:
        shared_elements = np.intersect1d(*elements)

    def build_incidence_matrix(side: int, columns: np.ndarray) -> np.ndarray:
        row_idx = np.repeat(np.arange(len(sizes[side])), sizes[side])
        col_idx = np.minimum(np.searchsorted(columns, elements[side]), len(columns) - 1)
        is_match = columns[col_idx] == elements[side]
        matrix = np.zeros((len(sizes[side]), len(columns)), np.float32)
        matrix[row_idx[is_match], col_idx[is_match]] = 1
        return matrix

    total = np.zeros((len(left), len(right)))
    step = max(_MAX_MATRIX_CELLS // max(len(left), len(right)), 1)
    for start in range(0, len(shared_elements), step):
        columns = shared_elements[start : start + step]
        block = build_incidence_matrix(0, columns)
        total += (
            block @ (block if left is right else build_incidence_matrix(1, columns)).T
        )
    if left is right:
        np.fill_diagonal(total, sizes[0])
    return total
