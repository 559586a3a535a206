"""Play and skip counts per category, for any number of columns in one pass."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.labels import is_labelled
from skipcast.schema import NUM_FOLDS, TARGET

COLUMN_NAME = "column_name"
CATEGORY = "category"
CATEGORY_KEY = (COLUMN_NAME, CATEGORY)

# Weight of the overall skip rate when smoothing a category's rate, as a pseudo-count of plays.
SMOOTHING = 50.0


def melt(
    plays: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (column name, string value) rows, retaining the ``keep`` columns."""
    values = [F.col(name).cast("string").alias(name) for name in columns]
    return plays.unpivot(list(keep), values, COLUMN_NAME, CATEGORY)


def compute_category_stats(
    plays: DataFrame,
    columns: Sequence[str],
    fold_columns: Mapping[str, str] | None = None,
    num_folds: int = NUM_FOLDS,
    with_unlabelled: Collection[str] = (),
    with_null: Collection[str] = (),
) -> DataFrame:
    """Count labelled ``plays`` and ``skips`` for each non-null category in ``columns``.

    ``fold_columns`` maps a column to the fold column used for its per-fold count arrays,
    ``fold_plays`` and ``fold_skips``. Subtracting a fold's entry from the total gives the
    out-of-fold count, which avoids a pass per fold. Columns in ``with_unlabelled`` also include
    categories seen only in unlabelled plays. Columns in ``with_null`` also include the null
    category, so their counts sum to the totals over all labelled plays.
    """
    fold_columns = fold_columns or {}
    unpivoted = (
        melt(plays, columns, keep=[TARGET, *dict.fromkeys(fold_columns.values())])
        .filter(is_labelled() | F.col(COLUMN_NAME).isin(*with_unlabelled))
        .filter(F.isnotnull(CATEGORY) | F.col(COLUMN_NAME).isin(*with_null))
    )

    agg_exprs = [
        F.count(TARGET).alias("plays"),
        F.zeroifnull(F.sum(TARGET)).alias("skips"),
    ]
    if fold_columns:
        fold_exprs = (
            F.when(F.col(COLUMN_NAME) == name, F.col(fold_col))
            for name, fold_col in fold_columns.items()
        )
        unpivoted = unpivoted.withColumn("_fold", F.coalesce(*fold_exprs))
        targets = [
            F.when(F.col("_fold") == fold, F.col(TARGET)) for fold in range(num_folds)
        ]
        agg_exprs += [
            F.array(*map(F.count, targets)).alias("fold_plays"),
            F.array(*(F.zeroifnull(F.sum(target)) for target in targets)).alias(
                "fold_skips"
            ),
        ]
    return unpivoted.groupBy(*CATEGORY_KEY).agg(*agg_exprs)


def smoothed_rate(
    skips: Column, plays: Column, prior: Column | float, smoothing: float = SMOOTHING
) -> Column:
    """Return a category's skip rate smoothed towards the prior, or null if it has no plays."""
    return F.when(plays > 0, (skips + smoothing * prior) / (plays + smoothing))
