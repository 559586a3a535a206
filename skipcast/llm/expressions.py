"""Column expression helpers for operators written in pure Spark SQL."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for each element of any array function in ``body``.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer cannot inline and recompute it in downstream filters."""
    return F.explode(F.array(value))


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def index_range(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if ``count`` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def size_or_zero(values: Column) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))
