"""Tests for toxic term normalization, matching, scoring and fitting. All insults are synthetic."""

from __future__ import annotations

import random

import pytest

from skipcast.llm.folding import folded_words
from skipcast.llm.lexicon_fitting import fit_lexicon
from skipcast.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    build_matcher,
    drop_toxic,
    matched_terms,
    score_toxicity,
)
from tests.llm import support
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "disguised",
    [
        "Stupid LOSER!",
        "5tup1d, l0$3r",
        "stup!d 1oser",
        "ѕtuріd lоsеr",
        "ｓｔｕｐｉｄ lo\u200bser",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert folded_words(disguised) == folded_words("stupid loser")


def test_normalization_preserves_numbers_and_accents():
    assert folded_words("Room 455 costs $30, café!") == [
        "room",
        "455",
        "costs",
        "30",
        "café",
    ]


def test_terms_match_as_whole_words_outside_exceptions():
    matcher = build_matcher(["scum", "go away"], ["Soap-scum", "scum remover"])
    words = folded_words("Scum, scum! Soap scum; scummy scum remover. Go  away, scum")
    assert matched_terms(matcher, words) == ["scum", "scum", "go away", "scum"]
    assert matched_terms(build_matcher([], []), words) == []


def test_score_depends_on_term_weight_and_document_length(spark):
    lexicon = Lexicon({"Dolt": 1.0, "silly": 0.2}, ["dolt database"])
    texts = [
        f"d0lt dolt {random_text(1, 50)}",
        f"dolt {random_text(1, 50)}",
        f"silly {random_text(1, 50)}",
        f"{random_text(1, 20_000)} dolt",
        f"the dolt database {random_text(1, 50)}",
    ]
    rows = (
        score_toxicity(table(spark, enumerate(texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.hits, row.predicted) for row in rows] == [
        (2, 1),
        (1, 1),
        (1, 0),
        (1, 0),
        (0, 0),
    ]
    scores = [row.score for row in rows]
    assert (
        scores == sorted(set(scores), reverse=True)
        and 0 <= scores[-1]
        and scores[0] <= 1
    )


def test_edge_case_rows_are_scored_and_retained(spark):
    docs = support.with_conflicting_columns(
        table(spark, [*make_edge_case_documents(), (None, "you m0ron")])
    )
    scored = score_toxicity(docs).collect()
    assert support.preserves_conflicting_columns(scored) and all(
        0 < row.score < 1 for row in scored
    )
    filtered_df = drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(make_edge_case_documents())


def test_fitted_lexicon_classifies_held_out_documents(spark):
    rng = random.Random(10)
    common_words = random_text("common", 300).split()
    toxic_words = random_text("slurs", 6).split()
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices(common_words, k=80) + rng.choices(toxic_words, k=2 * toxic)
            ),
        )
        for doc_id, toxic in labels
    ]
    docs = support.with_conflicting_columns(
        table(spark, rows + make_edge_case_documents())
    )
    edge_case_labels = [(None, 1), (901, 1), (902, None), (905, 0), (905, 0), (5000, 1)]
    lexicon = fit_lexicon(
        docs, table(spark, labels[:300] + edge_case_labels, LABEL_SCHEMA), max_rows=250
    )
    assert {*lexicon.weights} - {*STARTER_LEXICON.folded_weights()} == {*toxic_words}
    held_out = score_toxicity(table(spark, rows[300:]), lexicon).select(
        "doc_id", "predicted"
    )
    assert sorted(map(tuple, held_out.collect())) == labels[300:]


def test_fit_returns_starter_lexicon_for_single_class_labels(spark):
    labels = table(spark, [(1, 0)], LABEL_SCHEMA)
    assert fit_lexicon(table(spark, [(1, "fine")]), labels) == STARTER_LEXICON
