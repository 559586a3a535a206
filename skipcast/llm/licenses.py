"""Detect license notices in documents using only Spark SQL.

A logistic regression on sparse word n-grams classifies each paragraph as a known license family,
an unknown license, or not a notice. A family is reported only if the paragraph also contains most
of one of its templates. Out-of-vocabulary n-grams are dropped before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import KEY, POSITION, TEXT, attach, key_columns
from skipcast.llm.expressions import typed_literal, index_range, let, optimizer_barrier

NONE = "none"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier. All fields are plain data, serializable with ``dataclasses.asdict``.

    ``weights`` has one row per n-gram in ``vocabulary`` and one column per class. ``templates``
    holds the templates of each class as lists of vocabulary indices.
    """

    classes: Sequence[str]
    vocabulary: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Sequence[Sequence[Sequence[int]]]

    def logits(self, features: Column) -> Column:
        """Compute per-class logits from an array of distinct vocabulary indices."""
        weights = typed_literal(self.weights, "array<array<double>>")
        return F.aggregate(
            features,
            typed_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
        )

    def similarity(self, features: Column, class_index: Column) -> Column:
        """Return the highest n-gram containment in ``features`` among the class's templates."""
        return best_containment(
            typed_literal(self.templates, "array<array<array<int>>>")[class_index],
            features,
        )


def word_ngrams(words: Column) -> Column:
    """Return the word unigrams followed by the bigrams."""

    def append_bigrams(terms: Column) -> Column:
        starts = index_range(F.array_size(terms) - 1)
        bigrams = F.transform(
            starts, lambda i: F.concat(terms[i], F.lit(" "), terms[i + 1])
        )
        return F.concat(terms, bigrams)

    return let(words, append_bigrams)


def alphanumeric_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0)


def best_containment(templates: Column, features: Column) -> Column:
    """Return the largest fraction of any template found in ``features``, or 0 with no templates."""
    scores = F.transform(
        templates, lambda t: F.size(F.array_intersect(t, features)) / F.size(t)
    )
    return F.zeroifnull(F.array_max(scores))


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def normalize(exps: Column) -> Column:
        exp_sum = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
        return let(
            exp_sum, lambda total: F.transform(exps, lambda value: value / total)
        )

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda x_max: F.transform(values, lambda x: F.exp(x - x_max)),
        )

    return let(let(logits, exponentiate), normalize)


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per line that is more likely than not to be a license notice.

    The output has the document ``KEY``, the line index (``place``), the ``predicted`` class, its
    ``probability``, its template ``similarity``, and ``license``. ``license`` is the predicted
    family if both scores meet their thresholds, and ``unknown`` otherwise. Lines predicted as an
    unknown license are dropped unless they match the generic notice wording.
    """
    spark = docs.sparkSession
    vocabulary = F.posexplode(typed_literal(model.vocabulary, "array<string>")).alias(
        "feature", "ngram"
    )
    features = (
        docs.select(F.struct(*key_columns()).alias("key"), TEXT)
        .select("key", F.posexplode(F.split(TEXT, "\n")).alias(POSITION, "line"))
        .select(
            "key.*",
            POSITION,
            optimizer_barrier(word_ngrams(alphanumeric_words(F.col("line")))).alias(
                "ngrams"
            ),
        )
        .select(*KEY, POSITION, F.explode("ngrams").alias("ngram"))
        .join(F.broadcast(spark.range(1).select(vocabulary)), "ngram")
        .groupBy(*KEY, POSITION)
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )
    none_index = model.classes.index(NONE)
    license_probs = F.transform(
        "chances", lambda prob, i: F.when(i != none_index, prob)
    )
    best_index = (
        F.array_position(license_probs, F.array_max(license_probs)).cast("int") - 1
    )
    is_similar = F.col("similarity") >= min_similarity
    is_confirmed = is_similar & (F.col("probability") >= min_probability)
    return (
        features.withColumn(
            "chances", optimizer_barrier(softmax(model.logits(F.col("features"))))
        )
        .filter(F.col("chances")[none_index] < 0.5)
        .select(
            *KEY,
            POSITION,
            typed_literal(model.classes, "array<string>")[best_index].alias(
                "predicted"
            ),
            F.col("chances")[best_index].alias("probability"),
            model.similarity(F.col("features"), best_index).alias("similarity"),
        )
        .filter((F.col("predicted") != UNKNOWN) | is_similar)
        .withColumn(
            "license", F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
        )
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, **thresholds: float
) -> DataFrame:
    """Add ``license``, ``license_probability``, ``template_similarity`` and ``licenses`` (all
    confirmed families) to each document.

    ``license`` is the most probable confirmed family, with ties broken by earliest position. It is
    ``unknown`` if all notices are unconfirmed, and ``none`` with null scores if there is no notice,
    including for null or empty text. Duplicate rows and rows with a null id are scanned as usual.
    """
    is_known = F.col("license") != UNKNOWN
    rank = F.struct(is_known, "probability", -F.col(POSITION))
    doc_licenses = (
        classify_paragraphs(docs, model, **thresholds)
        .groupBy(*KEY)
        .agg(
            F.max_by(F.struct("license", "probability", "similarity"), rank).alias(
                "best"
            ),
            F.sort_array(F.collect_set(F.when(is_known, F.col("license")))).alias(
                "licenses"
            ),
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "license": F.coalesce(result["best"]["license"], F.lit(NONE)),
            "license_probability": result["best"]["probability"],
            "template_similarity": result["best"]["similarity"],
            "licenses": F.coalesce(result["licenses"], F.array()),
        }

    return attach(docs, doc_licenses, build_output_columns)
