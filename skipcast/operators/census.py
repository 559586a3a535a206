"""Per-user play counts, aggregated once and reused by several pipeline steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.runtime.storage import materialize_with_metrics
from skipcast.schema import TARGET, USER


@dataclass(frozen=True)
class PlayCounts:
    """Counts of ``rows``, ``labelled`` plays and ``skips``, both overall and ``by_user``.

    Used to compute the prior, assign folds and detect skewed users without rescanning the plays.
    """

    by_user: DataFrame
    rows: int
    labelled: int
    skips: int

    @classmethod
    def of(cls, plays: DataFrame) -> PlayCounts:
        """Count plays per user. If the user column is missing, group them all under a null user."""
        user = (
            F.col(USER)
            if USER in plays.columns
            else F.lit(None).cast("string").alias(USER)
        )
        counts = {
            "rows": F.count("*"),
            "labelled": F.count(TARGET),
            "skips": F.count_if(F.col(TARGET) == 1),
        }
        by_user = plays.groupBy(user).agg(
            *(count.alias(name) for name, count in counts.items())
        )
        sums = {name: F.zeroifnull(F.sum(name)) for name in counts}
        materialized, metrics = materialize_with_metrics(by_user, **sums)
        return cls(materialized, **metrics)

    @property
    def prior(self) -> float:
        """The overall skip rate of labelled plays, or 0 if there are none."""
        return self.skips / self.labelled if self.labelled else 0.0
