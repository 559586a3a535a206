"""Helpers for grouping keys, join keys and deterministic random values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a uniform 64-bit hash that depends only on the seed and the keys.

    Unlike ``rand``, it is stable across repartitioning and task retries. A null key gets its own
    hash, and distinct 64-bit ids never collide.
    """
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return ``seeded_hash`` scaled to [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def group_key(value: Column, null_token: str = "nan") -> Column:
    """Cast a key to string and fill nulls with ``null_token``, for tools that drop null keys."""
    return F.coalesce(value.cast("string"), F.lit(null_token))


def null_safe_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> Column:
    """Build a join condition over pairs of key columns in which null matches null."""
    return reduce(
        and_, (F.equal_null(a, b) for a, b in zip(left_keys, right_keys, strict=True))
    )
