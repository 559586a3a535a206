"""Union the train and test logs and derive the target from play outcomes.

Throughout the library a play is *labelled* if its ``target`` is not null. Only labelled plays
are used for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.schema import IS_TEST, OUTCOME, SKIP_OUTCOME, TARGET

UNLABELLED = "unlabelled"


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both logs by name, filling missing columns with null, and flag the test rows."""
    return train.withColumn(IS_TEST, F.lit(0)).unionByName(
        test.withColumn(IS_TEST, F.lit(1)), allowMissingColumns=True
    )


def derive_label(plays: DataFrame, skip_outcome: str = SKIP_OUTCOME) -> DataFrame:
    """Label all training plays, treating a null outcome as a non-skip, and drop the outcome."""
    return _with_target(plays, F.col(IS_TEST) == 0, skip_outcome)


def as_training_plays(log: DataFrame) -> DataFrame:
    """Flag a standalone log as training data and label it."""
    return derive_label(log.withColumn(IS_TEST, F.lit(0)))


def as_test_plays(log: DataFrame) -> DataFrame:
    """Flag a standalone log as test data, set a null target and drop the outcome."""
    return log.withColumns({IS_TEST: F.lit(1), TARGET: F.lit(None).cast("int")}).drop(
        OUTCOME
    )


def flag_unlabelled(plays: DataFrame, skip_outcome: str = SKIP_OUTCOME) -> DataFrame:
    """Label plays with a known outcome in either log, flag the rest and drop the outcome."""
    flagged = plays.withColumn(UNLABELLED, F.isnull(OUTCOME).cast("int"))
    return _with_target(flagged, F.isnotnull(OUTCOME), skip_outcome)


def _with_target(plays: DataFrame, has_label: Column, skip_outcome: str) -> DataFrame:
    is_skip = F.equal_null(OUTCOME, F.lit(skip_outcome)).cast("int")
    return plays.withColumn(TARGET, F.when(has_label, is_skip)).drop(OUTCOME)


def is_labelled() -> Column:
    """Return a predicate matching plays with a non-null target."""
    return F.isnotnull(TARGET)


def split_labelled(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labelled plays for training and unlabelled plays for scoring."""
    return plays.filter(is_labelled()), plays.filter(~is_labelled())


def count_by_label_status(plays: DataFrame) -> DataFrame:
    """Return one row with the counts of labelled and unlabelled plays."""
    labelled = F.count_if(is_labelled())
    unlabelled = F.count_if(~is_labelled())
    return plays.agg(labelled.alias("labelled"), unlabelled.alias(UNLABELLED))


def count_skips(plays: DataFrame, *keys: str) -> DataFrame:
    """Count labelled ``plays`` and ``skips`` grouped by ``keys``, including null keys."""
    skips = F.count_if(F.col(TARGET) == 1)
    return plays.groupBy(*keys).agg(
        F.count(TARGET).alias("plays"), skips.alias("skips")
    )


def as_counts(df: DataFrame) -> DataFrame:
    """Convert labelled plays to unit counts, so metrics accept raw or pre-aggregated input.

    Input without a target column is treated as ``count_skips`` output; zero counts are dropped.
    """
    if TARGET not in df.columns:
        return df.filter(F.col("plays") > 0)
    return df.filter(is_labelled()).withColumns(
        {"plays": F.lit(1), "skips": F.col(TARGET)}
    )


def balancing_weight() -> Column:
    """Return an aggregate expression for the positive-class weight that balances the classes."""
    skips = F.count_if(F.col(TARGET) == 1)
    non_skips = F.count_if(F.col(TARGET) == 0)
    return non_skips / F.greatest(skips, F.lit(1))


def class_balance(plays: DataFrame) -> DataFrame:
    """Return one row with the class counts, skip rate and class-balancing weight."""
    labelled = F.count(TARGET)
    skips = F.count_if(F.col(TARGET) == 1)
    return plays.filter(is_labelled()).agg(
        labelled.alias("plays"),
        skips.alias("skips"),
        (labelled - skips).alias("non_skips"),
        F.coalesce(F.try_divide(skips, labelled), F.lit(0.0)).alias("prior"),
        balancing_weight().alias("scale_pos_weight"),
    )


def label_prior(plays: DataFrame) -> float:
    """Return the skip rate of the labelled plays, or 0 if there are none."""
    return class_balance(plays).first()["prior"]
