"""Training and calibration for the license classifier.

License labels are rarely available, so positive examples are the catalogue's notices, augmented
with word dropout. Negative examples are ordinary lines sampled from the target corpus.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.llm.documents import ID, TEXT, bounded_sample
from skipcast.llm.expressions import typed_literal, optimizer_barrier
from skipcast.llm.license_notices import COMMON_LICENSES, LicenseCatalogue
from skipcast.llm.licenses import (
    NONE,
    UNKNOWN,
    LicenseModel,
    best_containment,
    alphanumeric_words,
    softmax,
    word_ngrams,
)
from skipcast.llm.templates import FUNCTION_WORDS
from skipcast.runtime.storage import materialize

_VARIANTS = 8
_DROPPED_PERCENT = 10
# Hold out one in every N examples for calibration.
_HELD_OUT_EVERY = 4
# Corpus lines containing this fraction of a template may be notices, so are not used as negatives.
_SUSPECT_SIMILARITY = 0.5
_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
_UNKNOWN_BIASES = (-1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0)


def fit_license_model(
    docs: DataFrame,
    catalogue: LicenseCatalogue = COMMON_LICENSES,
    *,
    max_rows: int = 2000,
) -> LicenseModel:
    """Train the classifier on the catalogue and one line from each of up to ``max_rows`` documents.

    The temperature and the ``unknown`` class bias are then tuned to minimize log loss on held-out
    examples, whose unknown licenses are not seen in training. ``docs`` may be empty or contain null
    texts, since the catalogue includes its own negative examples.
    """
    classes = [NONE, UNKNOWN, *catalogue.templates]
    catalogue_examples = _catalogue_examples(docs.sparkSession, catalogue, classes)
    original_notices = catalogue_examples.filter("variant = 0 AND label > 0").collect()
    vocabulary = sorted(
        {
            ngram
            for row in original_notices
            for ngram in row.ngrams
            if _is_informative(ngram)
        }
    )
    ngram_ids = {ngram: i for i, ngram in enumerate(vocabulary)}
    templates = [[] for _ in classes]
    for row in original_notices:
        if row.other is None and (
            feature_ids := {ngram_ids[n] for n in row.ngrams if n in ngram_ids}
        ):
            templates[row.label].append(sorted(feature_ids))

    vocab_array = typed_literal(vocabulary, "array<string>")
    features = F.transform(
        "ngrams", lambda ngram: F.array_position(vocab_array, ngram).cast("int") - 1
    )
    all_templates = F.flatten(typed_literal(templates, "array<array<array<int>>>"))
    is_possible_notice = (
        best_containment(all_templates, F.col("features")) >= _SUSPECT_SIMILARITY
    )
    examples = materialize(
        catalogue_examples.unionByName(
            _corpus_examples(docs, max_rows), allowMissingColumns=True
        )
        .withColumn("ngrams", F.array_intersect(vocab_array, "ngrams"))
        .groupBy("label", "ngrams", "held_out", F.isnull("variant").alias("is_found"))
        .count()
        .withColumn("features", optimizer_barrier(features))
        .filter(~(F.col("is_found") & is_possible_notice))
        .repartition(1)
        .sortWithinPartitions("label", "ngrams", "count")
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "vector", binary=True
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="count",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter(~F.col("held_out"))))
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    model = LicenseModel(
        classes, vocabulary, weights, lr_model.interceptVector.tolist(), templates
    )
    return _calibrate_model(model, examples.filter("held_out"))


def _is_informative(ngram: str) -> bool:
    return any(
        not word.isdigit() and word not in FUNCTION_WORDS for word in ngram.split()
    )


def _catalogue_examples(
    spark: SparkSession, catalogue: LicenseCatalogue, classes: list[str]
) -> DataFrame:
    """Generate labelled examples from the catalogue, applying word dropout to all but variant 0.

    Examples from ``catalogue.other`` are held out by license, and the rest by variant.
    """
    records = [
        {"label": classes.index(NONE), "text": text} for text in catalogue.ordinary
    ]
    for i, notices in enumerate(catalogue.other.values()):
        records += [
            {"label": classes.index(UNKNOWN), "text": t, "other": i} for t in notices
        ]
    for family, notices in {UNKNOWN: catalogue.generic, **catalogue.templates}.items():
        records += [{"label": classes.index(family), "text": text} for text in notices]

    def should_keep_word(_: Column, position: Column) -> Column:
        hash_bucket = F.pmod(F.xxhash64("text", "variant", position), F.lit(100))
        return (F.col("variant") == 0) | (hash_bucket >= _DROPPED_PERCENT)

    return (
        spark.range(0, 1, numPartitions=1)
        .select(
            F.inline(
                typed_literal(
                    records, "array<struct<label: int, text: string, other: int>>"
                )
            )
        )
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1))))
        .select(
            "label",
            "variant",
            "other",
            (F.coalesce("other", "variant") % _HELD_OUT_EVERY == 1).alias("held_out"),
            word_ngrams(
                F.filter(alphanumeric_words(F.col("text")), should_keep_word)
            ).alias("ngrams"),
        )
    )


def _corpus_examples(docs: DataFrame, max_rows: int) -> DataFrame:
    lines = F.split(TEXT, "\n")
    doc_hash = F.xxhash64(ID, TEXT)
    sampled_line = lines[F.pmod(doc_hash, F.size(lines)).cast("int")]
    return (
        bounded_sample(docs.select(ID, TEXT), max_rows, [ID])
        .filter(F.isnotnull(TEXT))
        .select(
            F.lit(0).alias("label"),
            (F.xxhash64(doc_hash) % _HELD_OUT_EVERY == 0).alias("held_out"),
            word_ngrams(alphanumeric_words(sampled_line)).alias("ngrams"),
        )
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    unknown_index = model.classes.index(UNKNOWN)
    grid = [
        {"temperature": t, "bias": b}
        for t, b in product(_TEMPERATURES, _UNKNOWN_BIASES)
    ]

    def calibrate_logit(logit: Column, i: Column) -> Column:
        return logit / F.col("temperature") + F.when(
            i == unknown_index, F.col("bias")
        ).otherwise(0)

    label_probability = softmax(F.transform("logits", calibrate_logit))[F.col("label")]
    losses = (
        held_out.select(
            "label", "count", model.logits(F.col("features")).alias("logits")
        )
        .select(
            "*",
            F.inline(
                typed_literal(grid, "array<struct<temperature: double, bias: double>>")
            ),
        )
        .groupBy("temperature", "bias")
        .agg(F.sum(-F.col("count") * F.log(label_probability + 1e-12)).alias("loss"))
    )
    best_params = losses.orderBy("loss", "temperature", "bias").first()
    intercepts = [value / best_params.temperature for value in model.intercepts]
    intercepts[unknown_index] += best_params.bias
    weights = [
        [value / best_params.temperature for value in row] for row in model.weights
    ]
    return replace(model, weights=weights, intercepts=intercepts)
