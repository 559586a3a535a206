"""Document keys, and helpers for joining per-document results back to the documents.

A document is identified by its id and text together. Rows that match on both are treated as one
document and get the same result. Rows that only share an id, or have a null id, never receive each
other's edits. Documents are ordered by id, nulls last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.lookup import SizedTable, lookup
from skipcast.runtime.storage import stage

ID = "doc_id"
TEXT = "text"

KEY = ("doc", "version")
POSITION = "place"
POSITIONS = "places"
ROW_COUNT = "rows"

MAX_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return expressions for the two document ``KEY`` columns. Neither is ever null."""
    exprs = (F.coalesce(F.col(ID).cast("bigint"), F.lit(MAX_ID)), F.xxhash64(TEXT))
    return [expr.alias(name) for expr, name in zip(exprs, KEY, strict=True)]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *,
    for_reuse: bool = False,
) -> DataFrame:
    """Left join ``results`` to ``docs`` and set the columns returned by ``build_columns``.

    ``results`` must have at most one row per ``KEY``. ``build_columns`` receives that row as a
    struct, or null if there is no match. The results are computed once and broadcast if small
    enough, which avoids shuffling the texts. Otherwise, ``for_reuse`` stages the output so that
    later passes do not repeat the shuffle.
    """
    result_column = unique_column_name(docs, "_result")
    sized_results = SizedTable.of(results)
    result_structs = sized_results.for_join().select(F.struct("*").alias(result_column))
    result = F.col(result_column)
    conditions = [
        key == result[field] for key, field in zip(key_columns(), KEY, strict=True)
    ]
    joined = (
        docs.join(result_structs, conditions, "left")
        .withColumns(dict(build_columns(result)))
        .drop(result_column)
    )
    return (
        stage(joined, "documents")
        if for_reuse and not sized_results.is_small
        else joined
    )


def first_occurrence() -> Column:
    """Return an aggregate giving the first occurrence's ``KEY`` and ``POSITION`` as a struct."""
    return F.min(F.struct(*KEY, POSITION))


def positions_except(occurrences: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return each document's sorted ``POSITIONS`` that are in ``occurrences`` but not ``excluded``."""
    flagged = occurrences.select(*KEY, POSITION, F.lit(False).alias("kept")).union(
        excluded.select(*KEY, POSITION, F.lit(True))
    )
    return (
        flagged.groupBy(*KEY, POSITION)
        .agg(F.max("kept").alias("kept"))
        .filter(~F.col("kept"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(POSITION)).alias(POSITIONS))
    )


def find_duplicate_positions(
    occurrences: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Return each document's ``POSITIONS`` whose content duplicates an earlier occurrence.

    ``content_columns`` are only grouped by, never joined on, so frequent values cause no skew.
    """
    first_occurrences = (
        occurrences.groupBy(*content_columns)
        .agg(first_occurrence().alias("first"))
        .select("first.*")
    )
    return positions_except(occurrences, first_occurrences)


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to its own aggregate, using ``ROW_COUNT`` in ``groups`` to salt skewed keys."""
    return lookup(
        df,
        groups,
        [join_key],
        how=how,
        match_nulls=False,
        row_id=row_id,
        key_rows=ROW_COUNT,
    )


def filter_duplicated(df: DataFrame, column: str, row_id: Sequence[str]) -> DataFrame:
    """Return the rows whose value in ``column`` occurs more than once."""
    duplicate_counts = (
        df.groupBy(column)
        .agg(F.count("*").alias(ROW_COUNT))
        .filter(F.col(ROW_COUNT) > 1)
    )
    return salted_join_groups(df, duplicate_counts, column, row_id, "left_semi")


def bounded_sample(df: DataFrame, limit: int, key: Sequence[str]) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``, independently of partitioning.

    The input is first filtered to about twice the limit, which keeps the final sort cheap.
    """
    fraction = 2 * limit / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *key), 11) / 2.0**53
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, *key).limit(limit)
