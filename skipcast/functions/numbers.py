"""Numeric cleaning and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECONDS_PER_MINUTE = 60_000.0

_INT_RANGE = (-(2**31), 2**31 - 1)
_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def flag_to_int(flag: Column) -> Column:
    """Return 1 for true and 0 for false or null."""
    return F.coalesce(flag.cast("int"), F.lit(0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clip(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clip ``value`` to a lower bound and an optional upper bound, preserving nulls."""
    clipped = F.when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def bin_values(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index of ``value``, or null if it is out of range.

    Bins are the right-closed intervals between ascending ``edges``.
    """
    bins = F.when(value <= edges[0], F.lit(None).cast("int"))
    for bin_index, upper in enumerate(edges[1:]):
        bins = bins.when(value <= upper, bin_index)
    return bins


def ms_to_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to fractional minutes."""
    return milliseconds / MILLISECONDS_PER_MINUTE


def log1p_nonnegative(value: Column) -> Column:
    """Return ``ln(1 + value)``, or 0 for null, NaN and negative values."""
    return F.when((value > 0) & ~F.isnan(value), F.log1p(value)).otherwise(0.0)


def safe_log1p(value: Column) -> Column:
    """Apply ``log1p_nonnegative`` to a numeric or raw string column.

    Returns 0 for anything that is not a finite decimal number.
    """
    text = value.cast("string")
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return log1p_nonnegative(finite_or_null(number))


def lenient_cast(value: Column, data_type: str) -> Column:
    """Cast to ``data_type``, returning null for invalid values instead of rounding or coercing.

    Integers and booleans that were exported as decimals, such as ``"1.0"``, are parsed exactly.
    """
    if data_type not in _INTEGRAL_TYPES:
        return value.try_cast(data_type)
    text = value.cast("string")
    number = text.try_cast("decimal(38, 19)")
    is_lossless = number.isin(0, 1) if data_type == "boolean" else number % 1 == 0
    return F.coalesce(
        text.try_cast(data_type), F.when(is_lossless, number.try_cast(data_type))
    )


def checked_int(value: Column, name: str) -> Column:
    """Cast to a 32-bit integer, failing the job on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(f"A value of {name} does not fit into 32 bits")
    return (
        F.when(~value.between(*_INT_RANGE), overflow_error).otherwise(value).cast("int")
    )
