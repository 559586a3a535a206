"""Skew-aware left joins against lookup tables of any size.

A table is broadcast only after its size has been measured. Larger tables use a shuffle join in
which each hot key is salted across as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skipcast.functions.keys import null_safe_join_condition
from skipcast.operators.hot_groups import NUM_SEGMENTS, HotGroups, Sampling
from skipcast.runtime import limits
from skipcast.runtime.storage import materialize_with_metrics
from skipcast.schema import ID

_SALT = "_salt"
WORD_BYTES = 8
_VARIABLE_TYPES = (StringType, BinaryType, ArrayType, StructType)


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its measured size."""

    rows: DataFrame
    bytes: int
    count: int | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> SizedTable:
        """Materialize ``rows`` and record the estimated byte size and row count."""
        size = F.zeroifnull(F.sum(estimate_row_bytes(rows.schema)))
        materialized, metrics = materialize_with_metrics(
            rows, bytes=size, count=F.count("*")
        )
        return cls(materialized, **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.bytes <= limits.max_broadcast_bytes(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the rows with a hint for the cheapest join strategy their size allows.

        Prefers a broadcast join, then a shuffle hash join, which avoids sorting the other side.
        """
        if self.is_small:
            return F.broadcast(self.rows)
        if self.bytes <= limits.max_hash_join_bytes(self.rows.sparkSession):
            return self.rows.hint("shuffle_hash")
        return self.rows


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of a row with this schema."""
    return _estimate_record_bytes(
        [(F.col(field.name), field.dataType) for field in schema]
    )


def _estimate_record_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column:
    size = F.lit(WORD_BYTES * (len(fields) + 1)).cast("bigint")
    for value, data_type in fields:
        if isinstance(data_type, _VARIABLE_TYPES):
            size += F.zeroifnull(_estimate_content_bytes(value, data_type))
    return size


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(data_type, StructType):
        return _estimate_record_bytes(
            [(value[field.name], field.dataType) for field in data_type]
        )
    if not isinstance(data_type.elementType, _VARIABLE_TYPES):
        return (F.array_size(value) + 2) * WORD_BYTES
    return F.aggregate(
        value,
        F.lit(0).cast("bigint"),
        lambda acc, element: acc
        + _estimate_record_bytes([(element, data_type.elementType)]),
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping only the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = null_safe_join_condition(keys, list(renamed.values()))
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    *,
    how: str = "left",
    match_nulls: bool = True,
    row_id: Sequence[str] = (ID,),
    onto: DataFrame | None = None,
    sampling: Sampling | None = None,
    key_rows: str | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row per join key.

    ``how`` may also be ``inner``, ``left_semi`` or ``left_anti``. The join is null-safe unless
    ``match_nulls`` is False, which is cheaper. ``row_id`` names the columns that identify a row
    within a key; they are hashed to salt hot keys. ``onto`` may be a wider version of ``rows`` to
    join instead, in which case the cheaper ``rows`` is only used to detect hot keys. If
    ``sampling`` is given, ``rows`` is not counted and only needs to contain the sampled rows. If
    ``key_rows`` names a column of ``table`` with per-key row counts, hot keys are detected without
    reading ``rows``; that column is excluded from the result.
    """
    onto = rows if onto is None else onto
    join = join_on if match_nulls else DataFrame.join
    sized = table if isinstance(table, SizedTable) else SizedTable.of(table)
    if sized.is_small:
        hot = None
    elif key_rows:
        hot = HotGroups.counted(sized.rows, keys, key_rows)
    else:
        sampling = sampling or Sampling.of(rows, row_id)
        hot = sampling.hot_keys(rows, keys) if sampling else None
    if key_rows:
        sized = replace(sized, rows=sized.rows.drop(key_rows))
    if hot is None:
        return join(onto, sized.for_join(), list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_segment_counts = join_on(df, hot.for_join(hot.rows), keys, "left")
        return with_segment_counts.withColumn(_SALT, salt).drop(NUM_SEGMENTS)

    n_salts = F.coalesce(NUM_SEGMENTS, F.lit(1))
    left = add_salt(onto, F.pmod(F.xxhash64(*row_id), n_salts))
    right = replace(
        sized, rows=add_salt(sized.rows, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    return join(left, right.for_join(), [*keys, _SALT], how).drop(_SALT)
