"""Toxicity lexicon training and score calibration from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import ID, TEXT, bounded_sample
from skipcast.llm.folding import folded_texts
from skipcast.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    build_matcher,
    intensity,
    matched_terms,
)
from skipcast.runtime.storage import materialize_with_metrics

LABEL = "toxic"

# Minimum log-likelihood ratio of a word against the base rate. A word gets half its weight when
# the ratio equals _EVIDENCE_SMOOTHING.
_MIN_EVIDENCE = 4.0
_EVIDENCE_SMOOTHING = 6.0
# Minimum toxic rate of a word, rescaled so that 0 is the base rate and 1 is always toxic.
_MIN_PURITY = 0.5
_MAX_WORD_LENGTH = 64
_MAX_BUFFERED_WORDS = 300_000
_NEWTON_STEPS = 50


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    base: Lexicon = STARTER_LEXICON,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``base`` with words that predict toxicity, and calibrate its score.

    ``labels`` must have ``doc_id`` and ``toxic`` (0 or 1). Training uses a deterministic sample of
    at most ``max_rows`` labelled documents and keeps the top ``max_terms`` words by weight. The
    logistic curve is fitted on leave-one-out weights, so a document's own label does not leak into
    its score.

    Rows with a null id, label or text are ignored. Duplicate texts count once, and as toxic if
    their labels conflict. Returns ``base`` unchanged unless both classes are present.
    """
    valid_labels = labels.filter(F.isnotnull(ID) & F.col(LABEL).isin(0, 1)).select(
        ID, LABEL
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, max_rows, [ID, LABEL]))
    examples, class_counts = materialize_with_metrics(
        docs.select(ID, TEXT)
        .filter(F.isnotnull(TEXT))
        .join(sampled_labels, ID)
        .groupBy(TEXT)
        .agg(F.max(LABEL).cast("int").alias(LABEL)),
        toxic=F.count_if(F.col(LABEL) == 1),
        clean=F.count_if(F.col(LABEL) == 0),
    )
    if not all(class_counts.values()):
        return base

    top_words = (
        _compute_word_weights(examples)
        .orderBy(F.desc("weight"), "word")
        .limit(max_terms)
        .collect()
    )
    base_weights = base.folded_weights()

    def merge_weights(column: str) -> dict[str, float]:
        return base_weights | {
            w.word: max(w[column], base_weights.get(w.word, 0))
            for w in top_words
            if w[column]
        }

    held_out_weights = (merge_weights("without_clean"), merge_weights("without_toxic"))
    calibration_data = (
        _compute_intensities(examples, held_out_weights, base)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    intercept, slope = _fit_logistic_curve(
        calibration_data["intensity"].to_numpy(),
        calibration_data[LABEL].to_numpy(),
        base,
    )
    return replace(
        base, weights=merge_weights("weight"), intercept=intercept, slope=slope
    )


def _compute_word_weights(examples: DataFrame) -> DataFrame:
    """Compute each word's ``weight`` and its leave-one-out weight for each class."""
    counts, totals = materialize_with_metrics(
        examples.mapInArrow(_count_words, "word string, clean bigint, toxic bigint")
        .groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        clean=F.zeroifnull(F.sum("clean")),
        toxic=F.zeroifnull(F.sum("toxic")),
    )
    base_rate = (totals["toxic"] + 1) / (totals["toxic"] + totals["clean"] + 2)
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    return counts.select(
        "word",
        _toxicity_weight(toxic_count, clean_count, base_rate).alias("weight"),
        _toxicity_weight(
            toxic_count, F.greatest(clean_count - 1, F.lit(0)), base_rate
        ).alias("without_clean"),
        _toxicity_weight(
            F.greatest(toxic_count - 1, F.lit(0)), clean_count, base_rate
        ).alias("without_toxic"),
    ).filter((F.col("without_clean") > 0) & (F.length("word") <= _MAX_WORD_LENGTH))


def _toxicity_weight(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return a weight in [0, 1] that is high for words in many toxic and few clean documents."""
    total_count = toxic_count + clean_count

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (total_count * expected_rate))
        ).otherwise(0.0)

    evidence = log_likelihood_term(toxic_count, base_rate) + log_likelihood_term(
        clean_count, 1 - base_rate
    )
    purity = ((toxic_count + base_rate) / (total_count + 1) - base_rate) / (
        1 - base_rate
    )
    weight = purity * purity * evidence / (evidence + _EVIDENCE_SMOOTHING)
    return F.when(
        (purity >= _MIN_PURITY) & (evidence >= _MIN_EVIDENCE), weight
    ).otherwise(0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_counts(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        count_arrays = [
            pa.array([counter.pop(word, 0) for word in words], pa.int64())
            for counter in counts
        ]
        return pa.record_batch(
            [pa.array(words, pa.string()), *count_arrays], ["word", "clean", "toxic"]
        )

    counts_by_label = (Counter(), Counter())
    for batch in batches:
        for words, label in zip(
            folded_texts(batch[TEXT]), batch[LABEL].to_pylist(), strict=True
        ):
            counts_by_label[label].update(set(words))
            if len(counts_by_label[label]) > _MAX_BUFFERED_WORDS:
                yield flush_counts(counts_by_label)
    yield flush_counts(counts_by_label)


def _compute_intensities(
    examples: DataFrame, weights_by_label: tuple[dict, dict], base: Lexicon
) -> DataFrame:
    matcher = build_matcher(
        weights_by_label[0].keys() | weights_by_label[1].keys(), base.exceptions
    )
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(
        (matcher, weights_by_label)
    )

    @F.arrow_udf("double")
    def held_out_intensity(texts: pa.Array, labels: pa.Array) -> pa.Array:
        automaton, weights = broadcast_lexicon.value
        intensities = []
        for words, label in zip(folded_texts(texts), labels.to_pylist(), strict=True):
            total_weight = sum(
                weights[label].get(term, 0) for term in matched_terms(automaton, words)
            )
            intensities.append(intensity(total_weight, len(words)))
        return pa.array(intensities, pa.float64())

    intensity_expr = held_out_intensity(TEXT, LABEL).alias("intensity")
    return examples.select(intensity_expr, LABEL, F.xxhash64(TEXT).alias("draw"))


def _fit_logistic_curve(
    intensities: np.ndarray, labels: np.ndarray, base: Lexicon
) -> tuple[float, float]:
    """Fit a logistic regression by damped Newton steps, with L2 regularization towards ``base``.

    The intercept is capped at -1 so that a text with no matches is never classified as toxic.
    """
    design = np.column_stack([np.ones(len(labels)), intensities])
    prior = np.array([base.intercept, base.slope])
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (labels - probabilities) - (coefficients - prior)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return min(float(coefficients[0]), -1.0), float(coefficients[1])
