"""Numeric encodings for categorical columns.

Each encoding builds a lookup entry from a category's statistics (``entry``), resolves it to a
value for each play (``pick``), and defines a default for plays without a value (``fallback``).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from skipcast.operators.category_stats import smoothed_rate

CODE = "code"
UNKNOWN_CODE = -1


@dataclass(frozen=True)
class Encoding(ABC):
    """Base class for encodings that map each play's value of ``column`` to a number."""

    column: str

    @abstractmethod
    def entry(self, prior: float) -> Column:
        """Compute a category's lookup entry from its row of statistics."""

    def pick(self, entry: Column) -> Column:
        """Resolve a category's lookup entry to the play's encoded value."""
        return entry

    @abstractmethod
    def fallback(self, prior: float) -> float:
        """Return the default value for a null or unseen category."""

    def to_json(self) -> dict[str, Any]:
        """Serialize the encoding type and options to a JSON-compatible dict."""
        return {"kind": type(self).__name__, **asdict(self)}

    @staticmethod
    def from_json(spec: Mapping[str, Any]) -> Encoding:
        """Deserialize an encoding from the output of ``to_json``."""
        encoding_types = {cls.__name__: cls for cls in (Frequency, SkipRate, Ordinal)}
        options = dict(spec)
        return encoding_types[options.pop("kind")](**options)


@dataclass(frozen=True)
class Frequency(Encoding):
    """Frequency encoding: the category's count of labelled plays, or 0 if null or unseen."""

    def entry(self, prior: float) -> Column:
        return F.col("plays")

    def fallback(self, prior: float) -> float:
        return 0


@dataclass(frozen=True)
class SkipRate(Encoding):
    """Target encoding: the category's skip rate on labelled plays, or the prior if null or unseen.

    Without ``fold`` the rate is in-sample: it includes the play's own target. With it, the rate
    is out-of-fold. A play with no fold then uses all folds, or gets the prior if
    ``prior_outside_folds`` is set.
    """

    smoothing: float = 0.0
    fold: str | None = None
    prior_outside_folds: bool = False

    def entry(self, prior: float) -> Column:
        """Return the rate or, with folds, an array: the no-fold rate, then out-of-fold rates."""

        def rate_excluding(skips: Column | int, plays: Column | int) -> Column:
            remaining_counts = F.col("skips") - skips, F.col("plays") - plays
            return smoothed_rate(*remaining_counts, prior, self.smoothing)

        if self.fold is None:
            return rate_excluding(0, 0)
        no_fold_rate = (
            F.lit(prior) if self.prior_outside_folds else rate_excluding(0, 0)
        )
        return F.array_prepend(
            F.zip_with("fold_skips", "fold_plays", rate_excluding), no_fold_rate
        )

    def pick(self, entry: Column) -> Column:
        return (
            entry
            if self.fold is None
            else F.get(entry, F.zeroifnull(F.col(self.fold) + 1))
        )

    def fallback(self, prior: float) -> float:
        return prior


@dataclass(frozen=True)
class Ordinal(Encoding):
    """Ordinal encoding: the 0-based index in the sorted vocabulary, or -1 if null or unseen.

    The vocabulary comes from the labelled plays, or from all plays if ``with_unlabelled`` is set.
    """

    with_unlabelled: bool = False

    def entry(self, prior: float) -> Column:
        return F.col(CODE)

    def fallback(self, prior: float) -> float:
        return UNKNOWN_CODE
