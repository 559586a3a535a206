"""Synthetic test documents and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_NAMES = (
    "doc",
    "version",
    "key",
    "place",
    "places",
    "hash",
    "node",
    "root",
    "first",
    "row",
    "lane",
    "size",
    "digest",
    "_result",
    "_Staying",
    "_toxicity",
    "_passages",
    "a.b",
    "with space",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_NAMES))


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_NAMES)


def random_text(seed: object, num_words: int) -> str:
    """Generate random lowercase words that are unlikely to repeat across seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bcdfghjkmnpqrstvwxz", k=6)) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    long_text = "\n".join(random_text(("long", line), 400) for line in range(250))
    duplicate_row = (905, f"{random_text('twice', 60)}\n{random_text('again', 60)}")
    return [
        (901, None),
        (902, ""),
        (903, " \n\t\n"),
        (904, long_text),
        duplicate_row,
        duplicate_row,
        (906, random_text("one text", 70)),
        (906, random_text("another text", 70)),
        (None, f"{random_text('no id', 70)} 漢字 naïve 🙂"),
        (None, None),
    ]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
