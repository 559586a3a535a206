"""ROC AUC, cross-validation summaries and feature importance rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.hot_groups import HotGroups, Sampling
from skipcast.operators.labels import as_counts, is_labelled
from skipcast.operators.scans import Scan
from skipcast.operators.sketches import QUANTILE_ACCURACY, limit_sketch_partitions
from skipcast.runtime import limits
from skipcast.runtime.storage import materialize, materialize_with_metrics
from skipcast.schema import FOLD, SCORE, TARGET

# Each class is summarised by this many quantiles, which bounds the error of the estimated AUC
# by 1 / _AUC_QUANTILES + 2 / QUANTILE_ACCURACY.
_AUC_QUANTILES = 1_000

_BAND = "_band"
_GLOBAL_KEY = "_whole_table"
# Limits the error of the sample quantiles used as band boundaries to a quarter of a band.
_ACCURACY_PER_BAND = 4


def roc_auc(scored: DataFrame, by: Sequence[str] = (), score: str = SCORE) -> DataFrame:
    """Compute the exact ROC AUC of labelled plays per ``by`` group; null if a class is missing.

    AUC is the fraction of (skip, non-skip) pairs where the skip scores higher, with ties counting
    half. Pairs are never materialized: plays are counted per distinct score, and a cumulative sum
    gives the non-skips below each score. This runs first within contiguous score bands, then
    across the band totals. Also returns the class counts and mean score. ``scored`` may contain
    individual plays or pre-aggregated counts.
    """
    non_skips = F.col("plays") - F.col("skips")
    counts = (
        as_counts(scored)
        .groupBy(*by, F.col(score).alias("_score"))
        .agg(F.sum("skips").alias("_skips"), F.sum(non_skips).alias("_others"))
    )
    counts = counts if by else counts.withColumn(_GLOBAL_KEY, F.lit(0))
    keys = by or [_GLOBAL_KEY]
    plays = F.col("_skips") + F.col("_others")
    bands = (
        _with_score_bands(counts, keys)
        .withColumns(_count_negatives_below(Scan([*keys, _BAND], ["_score"])))
        .groupBy(*keys, _BAND)
        .agg(
            _count_concordant_pairs().alias("_won_within"),
            F.sum(F.col("_score").cast("double") * plays).alias("_score_sum"),
            F.sum("_skips").alias("_skips"),
            F.sum("_others").alias("_others"),
        )
    )
    concordant_across_bands = F.col("_skips").cast("double") * F.col("_others_below")
    return (
        bands.withColumns(_count_negatives_below(Scan(keys, [_BAND])))
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum(plays)).alias("plays"),
            F.zeroifnull(F.sum("_skips")).alias("skips"),
            F.zeroifnull(F.sum("_others")).alias("non_skips"),
            (F.sum("_score_sum") / F.sum(plays)).alias("mean_score"),
            _auc_from_pairs(
                F.sum(F.col("_won_within") + concordant_across_bands)
            ).alias("auc"),
        )
    )


def _with_score_bands(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_BAND`` index that increases with score; a group that fits one task gets one band."""
    counts, metrics = materialize_with_metrics(counts, rows=F.count("*"))
    counts = counts.withColumn(_BAND, F.lit(0))
    if sampling := Sampling.of(counts, [*keys, "_score"], metrics["rows"]):
        sample = materialize(counts.filter(sampling.is_sampled))
        if hot := sampling.hot_keys(sample, keys):
            counts = _assign_quantile_bands(counts, sample, hot)
    num_partitions = limits.num_sort_partitions(counts.sparkSession, metrics["rows"])
    return (
        counts.repartition(num_partitions, *keys, _BAND) if num_partitions else counts
    )


def _assign_quantile_bands(
    counts: DataFrame, sample: DataFrame, hot: HotGroups
) -> DataFrame:
    """Assign hot-group rows to bands by binary search over their sampled score quantiles."""
    score = F.col("_score").cast("double")
    band = F.col(_BAND)
    depth = hot.all_pieces.bit_length()
    probabilities = _double_array_literal([i / 2**depth for i in range(1, 2**depth)])
    quantiles = F.percentile_approx(score, probabilities, _ACCURACY_PER_BAND * 2**depth)
    bounds = _double_array_literal(
        sample.filter(hot.covers & ~F.isnan(score)).agg(quantiles).first()[0] or [0.0]
    )
    for bit in reversed(range(depth)):
        reaches_bound = F.get(bounds, band + (2**bit - 1)) <= score
        counts = counts.withColumn(
            _BAND, band + F.when(reaches_bound, 2**bit).otherwise(0)
        )
    return counts.withColumn(_BAND, F.when(hot.covers, band).otherwise(0))


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], score: str = SCORE
) -> DataFrame:
    """Estimate ROC AUC within 0.002 in one pass, from a quantile sketch of each class."""
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _AUC_QUANTILES}D' for i in range(_AUC_QUANTILES))})"
    )
    sketches = (
        limit_sketch_partitions(scored.filter(is_labelled()))
        .groupBy(*by, TARGET)
        .agg(
            F.count("*").alias("_plays"),
            F.percentile_approx(score, probabilities, QUANTILE_ACCURACY).alias(
                "_quantiles"
            ),
        )
    )
    is_skip = F.col(TARGET) == 1
    counts = (
        sketches.withColumn("_score", F.explode("_quantiles"))
        .groupBy(*by, "_score")
        .agg(
            F.count_if(is_skip).alias("_skips"),
            F.count_if(~is_skip).alias("_others"),
            F.max(F.when(is_skip, F.col("_plays"))).alias("skips"),
            F.max(F.when(~is_skip, F.col("_plays"))).alias("non_skips"),
        )
    )
    # Each group now has at most one row per class and quantile, so a standard window is safe.
    return (
        counts.withColumns(_count_negatives_below(Scan(by, ["_score"])))
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.max("skips")).alias("skips"),
            F.zeroifnull(F.max("non_skips")).alias("non_skips"),
            _auc_from_pairs(_count_concordant_pairs()).alias("auc"),
        )
    )


def _count_negatives_below(scan: Scan) -> dict[str, Column]:
    return {"_others_below": scan.sum_before(F.col("_others"))}


def _count_concordant_pairs() -> Column:
    return F.sum(F.col("_skips") * (F.col("_others_below") + F.col("_others") / 2))


def _auc_from_pairs(concordant_pairs: Column) -> Column:
    return F.try_divide(
        concordant_pairs, F.sum("_skips").cast("double") * F.sum("_others")
    )


def unpivot_feature_scores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per labelled play and feature, using the feature value as the score."""
    values = [F.col(name).cast("double").alias(name) for name in features]
    return df.filter(is_labelled()).unpivot([TARGET], values, "feature", SCORE)


def cv_summary(scored: DataFrame, score: str = SCORE) -> DataFrame:
    """Return per-fold AUCs, their mean and population standard deviation, and the pooled AUC."""
    fold_and_pooled_keys = F.explode(F.array(F.col(FOLD), F.lit(None)))
    aucs = roc_auc(scored.withColumn(FOLD, fold_and_pooled_keys), [FOLD], score)
    is_fold, auc = F.isnotnull(FOLD), F.col("auc")
    summary = aucs.agg(
        F.collect_list(F.when(is_fold, F.struct(FOLD, "plays", "skips", auc))).alias(
            "folds"
        ),
        F.avg(F.when(is_fold, auc)).alias("mean_auc"),
        F.stddev_pop(F.when(is_fold, auc)).alias("std_auc"),
        F.max(F.when(~is_fold, auc)).alias("pooled_auc"),
    )
    return summary.select(
        F.inline(F.sort_array("folds")), "mean_auc", "std_auc", "pooled_auc"
    )


def mean_importance(importances: DataFrame) -> DataFrame:
    """Average ``(model, feature, importance)`` rows per feature and list the per-model values."""
    by_model = F.sort_array(F.collect_list(F.struct("model", "importance")))[
        "importance"
    ]
    return importances.groupBy("feature").agg(
        by_model.alias("fold_gains"), F.avg("importance").alias("importance")
    )


def top_features(importances: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` features with a 1-based rank in ``place``, breaking ties by name."""
    entry = F.struct(
        -F.col("importance"), "feature", F.struct(*importances.columns).alias("row")
    )
    top = importances.orderBy(F.desc("importance"), "feature").limit(top_n)
    ranked = top.agg(F.sort_array(F.collect_list(entry))["row"].alias("rows"))
    return ranked.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )
