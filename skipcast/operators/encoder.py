"""A single fitted lookup table for all encodings of all categorical columns.

Frequencies, skip rates and ordinal codes all derive from the same per-category counts, so one
aggregation fits them together and each column is joined once, however many encodings use it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.functions.numbers import checked_int
from skipcast.operators.category_stats import (
    CATEGORY,
    COLUMN_NAME,
    compute_category_stats,
)
from skipcast.operators.encoding_kinds import CODE, Encoding, Ordinal, SkipRate
from skipcast.operators.hot_groups import Sampling
from skipcast.operators.items import Items
from skipcast.operators.lookup import WORD_BYTES, SizedTable, lookup
from skipcast.operators.ordered_groups import scan_table
from skipcast.operators.scans import Scan
from skipcast.runtime import files, limits
from skipcast.runtime.storage import materialize, materialize_with_metrics
from skipcast.schema import CONTENT_COLUMNS, NUM_FOLDS, ID, PLAY_KEY
from skipcast.sources.outputs import read_manifest, write_manifest, write_table

Encodings = Mapping[str, Encoding]

_LOOKUP_PREFIX = "_found_"
_COLUMN_INDEX = "_column_no"
# Up to this many large lookups, a shuffle for each is cheaper than one shared join and a regroup.
_MAX_SEPARATE_SHUFFLES = 4


@dataclass(frozen=True)
class ItemTable:
    """A dimension table of item attributes, with one row per join ``key``."""

    rows: DataFrame
    key: Sequence[str]

    def attach(self, plays: DataFrame, onto: DataFrame | None = None) -> DataFrame:
        """Join the attributes to ``plays``, or to ``onto`` (the same plays with extra columns)."""
        return lookup(plays, self.rows, self.key, onto=onto)


@dataclass(frozen=True)
class Encoder:
    """Encodings keyed by output name, with their fitted per-category ``table`` and prior."""

    encodings: Encodings
    table: DataFrame
    prior: float
    column_bytes: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        plays: DataFrame,
        encodings: Encodings,
        folds: int = NUM_FOLDS,
        prior: float | None = None,
    ) -> Encoder:
        """Fit the encodings on the labelled plays. ``prior`` defaults to their skip rate."""
        if not encodings:
            raise ValueError("There is nothing to encode")
        columns = list(
            dict.fromkeys(encoding.column for encoding in encodings.values())
        )
        ordinals = _get_option_by_column(
            _filter_by_type(encodings, Ordinal), "with_unlabelled"
        )
        full_vocab_cols = [
            column for column, with_unlabelled in ordinals.items() if with_unlabelled
        ]
        # Keeping nulls for one column covers every play, which avoids an extra pass for the prior.
        table = compute_category_stats(
            plays,
            columns,
            _fold_columns(encodings),
            folds,
            full_vocab_cols,
            columns[:1],
        )
        table, metrics = materialize_with_metrics(
            _with_codes(table) if ordinals else table,
            prior=_skip_rate_in(columns[0]),
            sizes=F.array(
                *(_lookup_bytes(column, encodings, folds) for column in columns)
            ),
        )
        return cls(
            encodings=dict(encodings),
            table=table.filter(F.isnotnull(CATEGORY)),
            prior=float(metrics["prior"] if prior is None else prior),
            column_bytes=dict(zip(columns, metrics["sizes"], strict=True)),
        )

    def transform(
        self,
        plays: DataFrame,
        onto: DataFrame | None = None,
        row_count: int | None = None,
        attributes: ItemTable | None = None,
        items: Items | None = None,
    ) -> DataFrame:
        """Add every encoded column, replacing the source column if the names match.

        The smallest lookups are broadcast while their combined size fits the limit. They are
        joined first to avoid shuffling the strings they replace. Large item-level lookups and any
        ``attributes`` are added in one final join. If many other large lookups remain, they also
        share a join.

        ``onto`` may be ``plays`` with extra columns; it then receives the results and is computed
        only once. ``row_count`` is the number of plays, if known. If ``items`` was used to drop
        string columns from ``onto``, it supplies their values.
        """
        df = plays if onto is None else onto
        attribute_cols = attributes.rows.columns if attributes else []
        output_cols = list(
            dict.fromkeys([*df.columns, *attribute_cols, *self.encodings])
        )
        plays = self._with_inputs(plays)
        df = self._with_inputs(df)
        small_cols, large_cols = self._split_by_size()
        broadcast_encoder = self
        if large_cols and len(small_cols) > 1:
            # Materialize the small lookups so each broadcast avoids scanning the large ones.
            broadcast_encoder = replace(
                self, table=materialize(self._categories_of(small_cols))
            )
        small_item_cols = [
            column for column in small_cols if items and column in items.columns
        ]
        small_cols = [column for column in small_cols if column not in small_item_cols]
        df = self._picked(
            small_cols, broadcast_encoder._with_entries(small_cols, plays, df)
        )

        item_cols = self.large_item_columns
        if len(item_cols) == 1 and not attributes and not items:
            item_cols = []
        play_cols = [column for column in large_cols if column not in item_cols]
        if len(play_cols) > _MAX_SEPARATE_SHUFFLES:
            df = self._look_up_together(play_cols, plays, df, row_count)
        elif play_cols:
            df = self._look_up_in_turn(play_cols, plays, df, row_count)
        if item_cols and not items:
            item_key = dict.fromkeys(
                [*item_cols, *(attributes.key if attributes else ())]
            )
            items = Items.of(plays, list(item_key))
        if items:
            item_df = self._look_up_by_item(item_cols, items, attributes)
            item_df = broadcast_encoder._with_entries(
                small_item_cols, items.rows, item_df
            )
            df = self._picked([*item_cols, *small_item_cols], items.attach(item_df, df))
        elif attributes:
            df = attributes.attach(plays, df)

        encoded_cols = {
            name: F.coalesce(
                _LOOKUP_PREFIX + name, F.lit(encoding.fallback(self.prior))
            )
            for name, encoding in self.encodings.items()
        }
        return df.withColumns(encoded_cols).select(*output_cols)

    @property
    def large_item_columns(self) -> list[str]:
        """The item-level columns whose lookups are too large to broadcast."""
        return [
            column for column in self._split_by_size()[1] if column in CONTENT_COLUMNS
        ]

    def only(self, names: Iterable[str]) -> Encoder:
        """Return an encoder restricted to the named encodings, sharing the same lookup table."""
        encodings = {name: self.encodings[name] for name in names}
        sizes = {e.column: self.column_bytes[e.column] for e in encodings.values()}
        return replace(self, encodings=encodings, column_bytes=sizes)

    def save(self, path: str) -> None:
        """Write the lookup table, the prior and the encodings, overwriting existing output."""
        write_table(self.table, f"{path}/categories")
        encodings = {
            name: encoding.to_json() for name, encoding in self.encodings.items()
        }
        manifest = {
            "prior": self.prior,
            "encodings": encodings,
            "bytes": self.column_bytes,
        }
        write_manifest(self.table.sparkSession, manifest, f"{path}/manifest")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a ``save`` to ``path`` completed."""
        return files.is_complete(spark, f"{path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        """Load an encoder written by ``save``."""
        manifest = read_manifest(spark, f"{path}/manifest")
        encodings = {
            name: Encoding.from_json(spec)
            for name, spec in manifest["encodings"].items()
        }
        table = spark.read.parquet(f"{path}/categories")
        return cls(encodings, table, manifest["prior"], manifest["bytes"])

    def _with_inputs(self, plays: DataFrame) -> DataFrame:
        """Add missing inputs as nulls, since inference data has no folds and may lack a column."""
        input_types = dict.fromkeys(self.column_bytes, "string")
        input_types |= dict.fromkeys(_fold_columns(self.encodings).values(), "int")
        missing = input_types.keys() - plays.columns
        return plays.withColumns(
            {name: F.lit(None).cast(input_types[name]) for name in missing}
        )

    def _split_by_size(self) -> tuple[list[str], list[str]]:
        remaining_bytes = limits.max_broadcast_bytes(self.table.sparkSession)
        small_cols, large_cols = [], []
        for column in sorted(
            self.column_bytes, key=lambda name: (self.column_bytes[name], name)
        ):
            remaining_bytes -= self.column_bytes[column]
            (small_cols if remaining_bytes >= 0 else large_cols).append(column)
        return small_cols, large_cols

    def _categories_of(self, columns: Sequence[str]) -> DataFrame:
        return self.table.filter(F.col(COLUMN_NAME).isin(*columns))

    def _with_entries(
        self,
        columns: Sequence[str],
        plays: DataFrame,
        df: DataFrame,
        sampling: Sampling | None = None,
    ) -> DataFrame:
        """Add the lookup entries for ``columns``, with one join per column."""
        for column in columns:
            entries = (
                e.entry(self.prior).alias(name)
                for name, e in self._found([column]).items()
            )
            lookup_df = self._categories_of([column]).select(
                F.col(CATEGORY).alias(column), *entries
            )
            sized_table = SizedTable(lookup_df, self.column_bytes[column])
            df = lookup(
                plays,
                sized_table,
                [column],
                match_nulls=False,
                onto=df,
                sampling=sampling,
            )
        return df

    def _picked(self, columns: Sequence[str], df: DataFrame) -> DataFrame:
        """Resolve the lookup entries for ``columns`` to each play's encoded value."""
        encodings = self._found(columns)
        return df.withColumns(
            {name: e.pick(F.col(name)) for name, e in encodings.items()}
        )

    def _look_up_in_turn(
        self,
        columns: Sequence[str],
        plays: DataFrame,
        df: DataFrame,
        row_count: int | None,
    ) -> DataFrame:
        """Add the encoded values for ``columns``, with one shuffle per column."""
        # Reuse one sample to detect hot keys in all of these columns.
        sampling = Sampling.of(plays, [ID], row_count)
        is_sampled = sampling.is_sampled if sampling else F.lit(False)
        sample_df = materialize(plays.filter(is_sampled).select(ID, *columns))
        return self._picked(
            columns, self._with_entries(columns, sample_df, df, sampling)
        )

    def _look_up_by_item(
        self, columns: Sequence[str], items: Items, attributes: ItemTable | None
    ) -> DataFrame:
        """Return the items with their lookup entries for ``columns`` and any ``attributes``."""
        df = items.rows
        if len(columns) > _MAX_SEPARATE_SHUFFLES:
            joined_df = self._look_up_together(
                columns, df, df, items.count, whole_entries=True
            )
        else:
            joined_df = self._with_entries(
                columns, df, df, Sampling.of(df, [ID], items.count)
            )
        return attributes.attach(df, joined_df) if attributes else joined_df

    def _look_up_together(
        self,
        columns: Sequence[str],
        plays: DataFrame,
        df: DataFrame,
        row_count: int | None,
        whole_entries: bool = False,
    ) -> DataFrame:
        """Unpivot ``columns``, look up their encoded values in one join, and regroup by play.

        With ``whole_entries`` the caller resolves the entries, so no fold columns are needed.
        """
        encodings = self._found(columns)
        join_key = [_COLUMN_INDEX, CATEGORY]
        to_resolve = {} if whole_entries else encodings
        play_key = [name for name in PLAY_KEY if name in plays.columns]
        passthrough_cols = [*play_key, *set(_fold_columns(to_resolve).values())]
        long_df = plays.select(
            *passthrough_cols, F.posexplode(F.array(*columns)).alias(*join_key)
        )

        column_name = F.col(COLUMN_NAME)
        column_index = (
            F.array_position(F.lit(list(columns)), column_name).cast("int") - 1
        )
        entries = (
            F.when(column_name == encoding.column, encoding.entry(self.prior)).alias(
                name
            )
            for name, encoding in encodings.items()
        )
        lookup_df = self._categories_of(columns).select(
            column_index.alias(_COLUMN_INDEX), CATEGORY, *entries
        )
        sized_table = SizedTable(
            lookup_df, sum(self.column_bytes[column] for column in columns)
        )
        long_df = long_df.filter(F.isnotnull(CATEGORY))
        sampling = (
            Sampling.of(long_df, [ID], row_count * len(columns)) if row_count else None
        )
        encoded_df = (
            lookup(
                long_df,
                sized_table,
                join_key,
                how="inner",
                match_nulls=False,
                sampling=sampling,
            )
            .withColumns(
                {
                    name: encoding.pick(F.col(name))
                    for name, encoding in to_resolve.items()
                }
            )
            # A play's values now span partitions, so map-side aggregation would not help.
            .repartition(*play_key)
            .groupBy(*play_key)
            .agg(*(F.max(name).alias(name) for name in encodings))
        )
        return df.join(encoded_df, play_key, "left")

    def _found(self, columns: Sequence[str]) -> dict[str, Encoding]:
        """Return the encodings of ``columns``, keyed by temporary (pre-fallback) column name."""
        return {
            _LOOKUP_PREFIX + name: e
            for name, e in self.encodings.items()
            if e.column in columns
        }


def _with_codes(table: DataFrame) -> DataFrame:
    """Assign 0-based ordinal codes to each column's non-null categories, in ascending order."""

    def assign_codes(scan: Scan) -> dict[str, Column]:
        return {CODE: scan.sum_before(F.isnotnull(CATEGORY).cast("int"))}

    indexed_df = scan_table(table, [COLUMN_NAME], [CATEGORY], assign_codes)
    return indexed_df.withColumn(CODE, checked_int(F.col(CODE), CODE))


def _skip_rate_in(column: str) -> Column:
    """Return an aggregate expression for the skip rate across all categories of ``column``."""
    skips, plays = (_sum_for_column(column, F.col(name)) for name in ("skips", "plays"))
    return F.zeroifnull(F.try_divide(skips, plays))


def _lookup_bytes(column: str, encodings: Encodings, folds: int) -> Column:
    """Return an aggregate expression that estimates the size of one column's lookup in bytes."""
    column_encodings = [
        encoding for encoding in encodings.values() if encoding.column == column
    ]
    num_arrays = sum(isinstance(e, SkipRate) and bool(e.fold) for e in column_encodings)
    # Each row and each array has two words of overhead; an array holds folds + 1 rates.
    num_words = 2 + len(column_encodings) + num_arrays * (2 + folds + 1)
    return _sum_for_column(column, F.octet_length(CATEGORY) + num_words * WORD_BYTES)


def _sum_for_column(column: str, value: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col(COLUMN_NAME) == column, value)))


def _filter_by_type(
    encodings: Encodings, encoding_type: type[Encoding]
) -> list[Encoding]:
    return [
        encoding
        for encoding in encodings.values()
        if isinstance(encoding, encoding_type)
    ]


def _fold_columns(encodings: Encodings) -> dict[str, str]:
    return _get_option_by_column(
        [rate for rate in _filter_by_type(encodings, SkipRate) if rate.fold], "fold"
    )


def _get_option_by_column(encodings: Sequence[Encoding], option: str) -> dict:
    """Return ``option`` by column. A column's encodings must agree on it, as they share a table."""
    values_by_column = {}
    for encoding in encodings:
        value = getattr(encoding, option)
        if values_by_column.setdefault(encoding.column, value) != value:
            raise ValueError(f"The encodings of {encoding.column} disagree on {option}")
    return values_by_column
