"""Toxicity scoring with a weighted lexicon.

A single Aho-Corasick pass over the normalized text finds all terms and exception phrases. The
weights of terms outside exception phrases are summed and divided by the text length, and a logistic
function maps that density to a score. Scoring is a projection and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.llm.documents import TEXT, unique_column_name
from skipcast.llm.folding import folded_texts, folded_words

THRESHOLD = 0.5
# Smoothing added to each word count so that one low-weight term cannot flag a very short text.
PRIOR_WORDS = 100

# English insults and threats. Terms that are rarely benign have higher weights.
COMMON_INSULTS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 0.9,
    "cretin": 0.9,
    "dumbass": 0.9,
    "fuck off": 1.0,
    "fuck you": 1.0,
    "go to hell": 0.8,
    "idiot": 0.8,
    "idiots": 0.8,
    "imbecile": 0.9,
    "kill yourself": 1.0,
    "loser": 0.5,
    "moron": 0.8,
    "morons": 0.8,
    "pathetic": 0.4,
    "piece of shit": 1.0,
    "scum": 0.7,
    "scumbag": 0.9,
    "shut up": 0.4,
    "stupid": 0.5,
    "worthless": 0.4,
}
# Allowlist of phrases in which an otherwise insulting word is benign.
HARMLESS_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "trash collection",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, exception phrases, and the score's logistic coefficients."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -5.0
    slope: float = 4.0

    def folded_weights(self) -> dict[str, float]:
        """Return weights keyed by normalized term, keeping the highest weight on collision."""
        sorted_weights = sorted(self.weights.items(), key=lambda entry: entry[1])
        return {" ".join(folded_words(term)): weight for term, weight in sorted_weights}


STARTER_LEXICON = Lexicon(COMMON_INSULTS, HARMLESS_PHRASES)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and the match count ``hits``.

    Scores depend only on the text, so duplicate rows and rows with a null id are scored normally.
    Null or empty text has no hits and gets the lowest score.
    """
    temp_col = unique_column_name(docs, "_toxicity")
    toxicity = F.col(temp_col)
    output_columns = {
        "score": toxicity["score"],
        "predicted": (toxicity["score"] >= THRESHOLD).cast("int"),
        "hits": toxicity["hits"],
    }
    scored = docs.withColumn(temp_col, _toxicity_column(docs.sparkSession, lexicon))
    return scored.withColumns(output_columns).drop(temp_col)


def drop_toxic(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving columns unchanged."""
    return docs.filter(
        _toxicity_column(docs.sparkSession, lexicon)["score"] < THRESHOLD
    )


def build_matcher(
    terms: Iterable[str], exceptions: Iterable[str]
) -> ahocorasick.Automaton:
    """Build a whole-word automaton from already normalized ``terms`` and raw ``exceptions``."""
    matcher = ahocorasick.Automaton()
    phrases = (" ".join(folded_words(phrase)) for phrase in exceptions)
    for is_exception, entries in ((False, terms), (True, phrases)):
        for entry in filter(None, entries):
            matcher.add_word(f" {entry} ", (entry, is_exception))
    matcher.make_automaton()
    return matcher


def matched_terms(matcher: ahocorasick.Automaton, words: Sequence[str]) -> list[str]:
    """Return all term matches in the normalized words, except those inside an exception phrase."""
    if not len(matcher):
        return []
    matches = [
        (end - len(entry), -end, not is_exception, entry)
        for end, (entry, is_exception) in matcher.iter(f" {' '.join(words)} ")
    ]
    terms, exception_end = [], 0
    for _, negated_end, is_term, entry in sorted(matches):
        if not is_term:
            exception_end = max(exception_end, -negated_end)
        elif -negated_end > exception_end:
            terms.append(entry)
    return terms


def intensity(weight: float, num_words: int) -> float:
    """Return the log-scaled matched weight per thousand words."""
    return math.log1p(1000 * max(weight, 0.0) / (num_words + PRIOR_WORDS))


def _toxicity_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    term_weights = lexicon.folded_weights()
    broadcast = spark.sparkContext.broadcast(
        (build_matcher(term_weights, lexicon.exceptions), term_weights)
    )
    intercept = lexicon.intercept
    slope = lexicon.slope

    @F.arrow_udf("score double, hits int")
    def toxicity(texts: pa.Array) -> pa.Array:
        matcher, weights = broadcast.value
        scores, hits = [], []
        for words in folded_texts(texts):
            terms = matched_terms(matcher, words)
            logit = intercept + slope * intensity(
                sum(map(weights.get, terms)), len(words)
            )
            scores.append((1 + math.tanh(logit / 2)) / 2)
            hits.append(len(terms))
        columns = [pa.array(scores, pa.float64()), pa.array(hits, pa.int32())]
        return pa.StructArray.from_arrays(columns, ["score", "hits"])

    return toxicity(TEXT)
