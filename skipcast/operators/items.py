"""Item dimension table, used to run large lookups per distinct item instead of per play.

Names and URIs make up most of a play's size. Once their hashes are verified to be collision-free,
plays can be shuffled with the hashes in place of the strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import materialize_with_metrics
from skipcast.schema import ARTIST_NAME, ID, TARGET, TRACK

# History features compare these columns across plays, so each is hashed separately.
COMPARED_COLUMNS = (TRACK, ARTIST_NAME)

_PLAYS = "_item_plays"
_VARIANT = "_item_variant"


@dataclass(frozen=True)
class Items:
    """One row and surrogate ID per combination of ``columns``, labelled if any of its plays is."""

    rows: DataFrame
    columns: Sequence[str]
    count: int
    is_hashed: bool = False

    @classmethod
    def of(cls, plays: DataFrame, columns: Sequence[str]) -> Items:
        """Extract and materialize the distinct items in ``plays``."""
        label_aggs = [F.max(TARGET).alias(TARGET)] if TARGET in plays.columns else []
        item_counts = plays.groupBy(*columns).agg(
            F.count("*").alias(_PLAYS), *label_aggs
        )
        items_with_id = item_counts.withColumn(ID, F.monotonically_increasing_id())
        rows, metrics = materialize_with_metrics(items_with_id, count=F.count("*"))
        return cls(rows, columns, **metrics)

    def hashed(self) -> Items | None:
        """Return hash-keyed items for use with ``shortened`` plays, or None on a hash collision."""
        hashed = replace(self, rows=self._with_variant(self.rows), is_hashed=True)
        collisions = F.count("*") - F.count_distinct(F.struct(*hashed._key))
        for name, hash_expr in self._hashes.items():
            collisions += F.count_distinct(name) - F.count_distinct(hash_expr)
        return None if hashed.rows.agg(collisions).first()[0] else hashed

    def shortened(self, plays: DataFrame) -> DataFrame:
        """Hash the track and artist, and replace the other item columns with a single hash."""
        rows = self._with_variant(plays).withColumns(self._hashes)
        return rows.drop(
            *(name for name in self.columns if name not in COMPARED_COLUMNS)
        )

    def attach(self, table: DataFrame, onto: DataFrame) -> DataFrame:
        """Enrich the plays in ``onto`` with the columns ``table`` adds to ``rows``, in one join."""
        new_cols = table.drop(*self.rows.columns).columns
        if self.is_hashed:
            table = table.withColumns(self._hashes)
        return lookup(
            onto,
            table.select(*self._key, _PLAYS, *new_cols),
            self._key,
            key_rows=_PLAYS,
        )

    @property
    def _key(self) -> Sequence[str]:
        if not self.is_hashed:
            return self.columns
        return [TRACK, _VARIANT] if TRACK in self.columns else [_VARIANT]

    @property
    def _hashes(self) -> dict[str, Column]:
        names = [name for name in COMPARED_COLUMNS if name in self.columns]
        return {name: F.when(F.isnotnull(name), _hash([name])) for name in names}

    def _with_variant(self, rows: DataFrame) -> DataFrame:
        """Add a hash that distinguishes items with the same track or with no track."""
        return rows.withColumn(_VARIANT, _hash(self.columns))


def _hash(columns: Sequence[str]) -> Column:
    """Hash the columns along with their null flags, since Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
