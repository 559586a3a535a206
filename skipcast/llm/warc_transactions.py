"""Group WARC records into captures using their ``WARC-Concurrent-To`` headers.

A capture's records may appear in any order and across files. Records are matched to captures by
joining only their ids, so payloads, if the caller includes them, are shuffled only once. Heavily
referenced ids are salted in those joins, and their records are never collected into a single row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import ROW_COUNT, unique_column_name
from skipcast.operators.lookup import SizedTable, lookup
from skipcast.runtime.storage import materialize, materialize_with_metrics, stage

CAPTURE = "capture_id"
PART = "part"

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")


def assemble_transactions(
    records: DataFrame, metadata_per_row: int = 1000
) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``request``, ``response`` and a ``metadata``
    array. The nested structs include every column of ``records``, so drop unused columns first.

    A capture is a response, revisit or resource record. A request or metadata record belongs to a
    capture if either references the other or, failing that, if they are linked through one other
    record. If several captures match, the smallest id is used. Unmatched records get a row with a
    null response, keyed by the smallest id they reference, or their own id if there is none.

    Records of other types or with a null id are dropped, and the rest are deduplicated by id. If a
    capture has several requests, the one with the smallest id is kept.

    Each capture's main row has ``part`` 0. Only captures with more than ``metadata_per_row``
    metadata records have additional parts, each with about that many and no request or response.
    """
    if metadata_per_row < 1:
        raise ValueError("metadata_per_row must be positive")
    record_type = F.col("record_type")
    record = F.col("record")
    is_capture = record_type.isin(*_CAPTURE_TYPES)
    is_eligible = F.isnotnull("record_id") & (
        is_capture | record_type.isin(*_COMPANION_TYPES)
    )
    records = stage(records.filter(is_eligible), "warc-records")
    nested = records.select("record_id", record_type, F.struct("*").alias("record"))

    capture_mapping = _resolve_capture_ids(records, is_capture)
    capture_id = F.coalesce(CAPTURE, F.array_min(record["concurrent_to"]), "record_id")
    companions = (
        nested.filter(~is_capture)
        .groupBy("record_id")
        .agg(F.min(record).alias("record"))
        .join(capture_mapping, "record_id", "left")
        .select(
            capture_id.alias(CAPTURE),
            record["record_type"].alias("record_type"),
            record,
        )
    )
    oversized = _find_oversized_captures(
        records.filter(record_type == "metadata"), capture_mapping, metadata_per_row
    )
    return (
        _assign_parts(companions, oversized)
        .union(nested.filter(is_capture).withColumn(PART, F.lit(0)))
        .groupBy(CAPTURE, PART)
        .agg(
            F.min_by(
                record, F.when(record_type == "request", record["record_id"])
            ).alias("request"),
            F.min(F.when(is_capture, record)).alias("response"),
            F.sort_array(
                F.collect_list(F.when(record_type == "metadata", record))
            ).alias("metadata"),
        )
        .select(CAPTURE, "request", "response", "metadata", PART)
    )


def resolve_revisits(
    captures: DataFrame, refers_to: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Add ``revisited``, a struct of ``values`` from the capture referenced by ``refers_to``.

    The struct is null if the reference is null or the capture is missing. Only referenced captures
    are looked up, and heavily revisited captures are spread across tasks to avoid skew.
    """
    join_key = unique_column_name(captures, "_target")
    captures = stage(
        captures.drop("revisited").withColumn(join_key, refers_to), "captures"
    )
    revisited = F.struct(*(value.alias(name) for name, value in values.items()))
    originals = captures.select(
        F.col(CAPTURE).alias(join_key), revisited.alias("revisited")
    ).join(captures.select(join_key).distinct(), join_key, "left_semi")
    return lookup(
        captures, originals, [join_key], match_nulls=False, row_id=[CAPTURE]
    ).drop(join_key)


def _find_oversized_captures(
    metadata: DataFrame, capture_mapping: DataFrame, limit: int
) -> SizedTable:
    """Return captures with more than ``limit`` metadata records and their number of ``parts``."""
    return SizedTable.of(
        metadata.groupBy("record_id")
        .agg(F.min(F.array_min("concurrent_to")).alias("named"))
        .join(capture_mapping, "record_id", "left")
        .groupBy(F.coalesce(CAPTURE, "named", "record_id").alias(CAPTURE))
        .agg(F.count("*").alias(ROW_COUNT), F.ceil(F.count("*") / limit).alias("parts"))
        .filter(F.col("parts") > 1)
    )


def _assign_parts(companions: DataFrame, oversized: SizedTable) -> DataFrame:
    """Hash the metadata records of oversized captures into parts. All other records get part 0."""
    if not oversized.count:
        return companions.withColumn(PART, F.lit(0))
    id_col = "record.record_id"
    part = F.when(
        F.col("record_type") == "metadata", F.pmod(F.xxhash64(id_col), F.col("parts"))
    )
    joined = lookup(
        companions,
        oversized,
        [CAPTURE],
        match_nulls=False,
        row_id=[id_col],
        key_rows=ROW_COUNT,
    )
    return joined.select(
        *companions.columns, F.zeroifnull(part).cast("int").alias(PART)
    )


def _resolve_capture_ids(records: DataFrame, is_capture: Column) -> DataFrame:
    """Map each linked non-capture ``record_id`` to a ``capture_id`` within two hops, if any."""
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))
    captures = (
        records.filter(is_capture).select(F.col("record_id").alias("other")).distinct()
    )
    capture_flags = captures.withColumn("is_capture", F.lit(True))
    direct, metrics = materialize_with_metrics(
        lookup(edges, capture_flags, ["other"], match_nulls=False, row_id=["record_id"])
        .groupBy("record_id")
        .agg(F.min(F.when(F.col("is_capture"), F.col("other"))).alias(CAPTURE))
        .join(captures.toDF("record_id"), "record_id", "left_anti"),
        loose=F.count_if(F.isnull(CAPTURE)),
    )
    if not metrics["loose"]:
        return direct
    resolved = direct.filter(F.isnotnull(CAPTURE))
    capture_lookup = resolved.toDF("other", CAPTURE)
    indirect = (
        lookup(
            edges,
            capture_lookup,
            ["other"],
            how="inner",
            match_nulls=False,
            row_id=["record_id"],
        )
        .groupBy("record_id")
        .agg(F.min(CAPTURE).alias(CAPTURE))
        .join(direct.filter(F.isnull(CAPTURE)), "record_id", "left_semi")
    )
    return resolved.union(materialize(indirect))
