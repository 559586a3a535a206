"""Tests for sum-of-squares bin packing and the round trip between documents and sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skipcast.llm.packing import (
    DocumentPiece,
    assemble_sequences,
    best_fill_level,
    pack_documents,
    pack_lane,
)
from skipcast.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

WORD_VOCABULARY = "word_bpe_49k.json"


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def make_documents(lengths: list[int]) -> list[DocumentPiece]:
    return [
        DocumentPiece(doc_id, n, 0, np.arange(n, dtype="<u4").tobytes())
        for doc_id, n in enumerate(lengths)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=11, max_size=11), st.integers(1, 12))
def test_best_fill_level_minimises_sum_of_squares(partial_counts, length):
    counts = np.array([0, *partial_counts, 0], np.int32)

    def score_placement(level: int) -> int:
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + length] += 1
        return (updated_counts[1:-1] ** 2).sum()

    feasible_levels = [
        level for level in range(13 - length) if level == 0 or counts[level]
    ]
    assert best_fill_level(counts, length) == min(
        reversed(feasible_levels), key=score_placement
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.sampled_from([0.0, 0.05, 1.0]))
def test_pack_lane_emits_each_token_exactly_once(lengths, max_padding):
    sequences = list(pack_lane(make_documents(lengths), 16, max_padding))
    assert all(
        0 < sum(piece.length for piece in sequence) <= 16 for sequence in sequences
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(ids_of(piece.ids)[0] == piece.start for piece in pieces)
    actual = sorted(
        (piece.doc_id, token_id) for piece in pieces for token_id in ids_of(piece.ids)
    )
    assert actual == [
        (doc_id, token_id) for doc_id, n in enumerate(lengths) for token_id in range(n)
    ]
    if max_padding == 0:
        assert len(sequences) == -(-sum(lengths) // 16)
    if max_padding == 1:
        assert len(pieces) == sum(-(-n // 16) for n in lengths)


def test_packing_is_efficient_without_padding_limit():
    lengths = random.Random(11).choices(range(1, 100), k=4000)
    sequences = list(pack_lane(make_documents(lengths), 128, max_padding=1.0))
    assert sum(lengths) / (128 * len(sequences)) > 0.98


def test_unbounded_stream_of_identical_documents_yields_sequences():
    sequence = next(pack_lane(repeat(make_documents([9])[0]), 16, max_padding=0.0))
    assert sum(piece.length for piece in sequence) == 16


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(12)
    parts = [
        *" \t\n\r\x0b\x0c\x1c\x00\xa0\u0338\u0301'.,!<=-09sStTÉéßΣİ漢🙂",
        "'re",
        ". ",
        ", ",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", " mañana ", " größer. ", " très, "]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)),
    ]
    encoder = TextEncoder.load(spark, tokenizer_file(vocabulary))
    assert encoder.by_word == encoder.by_bare_word == (vocabulary == WORD_VOCABULARY)
    assert bool(encoder.spelling) == encoder.by_word
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    for start in (1000, 0, 2001):
        assert (
            list(map(ids_of, encoder.encode(pa.array(texts).slice(start))))
            == expected[start:]
        )


def test_packing_round_trips_documents_regardless_of_partitioning(spark):
    rows = [
        (doc_id, random_text(doc_id, doc_id * 7 % 90)) for doc_id in range(150)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(table(spark, rows))
    tokenizer_path = tokenizer_file(WORD_VOCABULARY)
    options = {"end_id": 1, "capacity": 200, "lane_documents": 60}
    packed_df = pack_documents(docs_df, tokenizer_path, **options)
    pieces = packed_df.collect()
    assert to_sorted_tuples(
        pack_documents(docs_df.repartition(3), tokenizer_path, **options).collect()
    ) == to_sorted_tuples(pieces)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, capacity=200).collect()
    }
    token_counts, actual = defaultdict(int), []
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        token_ids = ids_of(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        actual += [
            (piece.doc_id or 0, piece.doc_tokens, *t)
            for t in enumerate(token_ids, piece.start)
        ]
    for sequence_id, num_tokens in token_counts.items():
        assert len(ids_of(sequences[sequence_id].ids)) == (
            num_tokens if num_tokens.bit_count() == 1 else 200
        )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        expected += [
            (doc_id or 0, len(token_ids), *token) for token in enumerate(token_ids)
        ]
    assert sorted(actual) == sorted(expected)
