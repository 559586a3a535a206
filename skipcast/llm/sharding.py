"""Size-balanced shards clustered by metadata, using a k-d tree in pure Spark SQL.

Each node is split along its widest dimension so that bytes are divided in proportion to the
children's shard counts (the weighted median for an even count). Split points for all nodes in a
level are found together by iterative histogram refinement. Building the tree therefore shuffles
only aggregates, never documents. The tree itself, one split per shard, is evaluated as a column
expression and needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from skipcast.llm.documents import ID, KEY, TEXT, attach, key_columns
from skipcast.llm.expressions import typed_literal, optimizer_barrier
from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import stage

SHARD = "shard"
ROW_OVERHEAD_BYTES = 8

# Rows with identical text are colocated unless they exceed this fraction of a shard's size.
_MAX_GROUP_FRACTION = 0.1
# Allowed error in a split point, as a fraction of a shard's size.
_SPLIT_TOLERANCE = 0.001
_BINS = 4096
_COORDINATE_BITS = 30
_TIE_BITS = 32
_SLOT_BLOCKS_PER_TASK = 8


@dataclass
class _KdTreeNode:
    """A node covering shards ``first`` to ``first + shards - 1``, with its split search state.

    The split point is in the key range ``low`` to ``high`` of ``dimension``, ``wanted`` bytes in.
    Once it is found, keys below ``cut`` go to node ``child`` and the rest go to ``child + 1``.
    """

    first: int
    shards: int
    dimension: int = 0
    low: int = 0
    high: int = -1
    wanted: float = 0.0
    cut: int | None = None
    child: int = 0

    def children(self) -> list[_KdTreeNode]:
        if self.cut is None:
            return [_KdTreeNode(self.first, 1)]
        half = self.shards // 2
        return [
            _KdTreeNode(self.first, half),
            _KdTreeNode(self.first + half, self.shards - half),
        ]


_NODE_TYPE = (
    "struct<first: int, shards: int, dimension: int, low: bigint, high: bigint, wanted: double, "
    "cut: bigint, child: int>"
)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Build a shard manifest with one row per input row.

    The columns are ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and the ``KEY``
    columns. Slots within a shard are consecutive from 0, in a deterministic pseudorandom order.

    Pass exactly one of ``shards`` and ``target_bytes``. A row's size is the UTF-8 byte length of
    its text plus 8; null text counts as empty. Shard sizes differ by at most about one group.
    Rows with identical text form a group, assigned using its first row's metadata; groups larger
    than 10% of a shard are assigned row by row. With too few groups, some shards stay empty.

    Numeric and temporal ``dimensions`` are min-max scaled, and all others are categorical. Null
    and non-finite values sort first. A hash breaks ties, so one source can span many shards.
    Duplicate rows and rows with a null id each get a slot.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or positive target_bytes"
        )
    text = F.coalesce(TEXT, F.lit(""))
    coordinates = [_dimension_value(docs, name) for name in dimensions] or [F.lit(0.0)]
    rows = docs.select(
        ID,
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *key_columns(),
        F.array(*coordinates).alias("position"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stage(rows, "shard-rows")
    axes = range(len(coordinates))
    stats = rows.agg(
        F.zeroifnull(F.sum("size")).alias("bytes"), *_bounding_box("position", axes)
    ).first()
    shards = shards or max(math.ceil(stats.bytes / target_bytes), 1)

    shard_bytes = stats.bytes / shards
    point = F.array(
        *(
            _quantize_coordinate(axis, stats.lows[axis], stats.highs[axis])
            for axis in axes
        )
    )
    points = _colocate_groups(rows, _MAX_GROUP_FRACTION * shard_bytes).withColumn(
        "position", point
    )
    sharded = _partition_by_kd_tree(
        stage(points, "shard-points"), axes, shards, _SPLIT_TOLERANCE * shard_bytes
    )
    return _with_slots(sharded, shards).select(
        ID, "size", "text_crc32", SHARD, "slot", *KEY
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write documents and their ``slot`` to a new Parquet folder, partitioned by ``shard``.

    Reading a shard's files in name order yields its rows in slot order.
    """
    assignments = manifest.groupBy(*KEY).agg(
        F.count("*").alias("rows"), F.min(SHARD), F.min("slot")
    )
    assignments = assignments.toDF(*KEY, "rows", SHARD, "slot")
    nested_docs = docs.select(
        ID, TEXT, F.struct(docs.drop(SHARD, "slot")["*"]).alias("row")
    )
    joined = attach(nested_docs, assignments, lambda assignment: {"place": assignment})
    unique_rows = joined.filter("place.rows = 1").select(
        "row.*", f"place.{SHARD}", "place.slot"
    )
    duplicates = joined.filter("place.rows > 1").select(*key_columns(), "row")
    duplicates = duplicates.dropDuplicates(list(KEY))
    expanded = lookup(
        manifest,
        duplicates,
        KEY,
        how="inner",
        match_nulls=False,
        row_id=[SHARD, "slot"],
    )
    (
        unique_rows.union(expanded.select("row.*", SHARD, "slot"))
        .repartitionByRange(SHARD, "slot")
        .sortWithinPartitions(SHARD, "slot")
        .write.partitionBy(SHARD)
        .parquet(path)
    )


def _dimension_value(docs: DataFrame, name: str) -> Column:
    value = docs[name]
    data_type = docs.schema[name].dataType
    if isinstance(data_type, DateType):
        value = F.unix_date(value)
    elif not isinstance(data_type, (NumericType, TimestampType)):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def _bounding_box(column: str, axes: range) -> list[Column]:
    """Return the element-wise min (``lows``) and max (``highs``) aggregates of an array column."""
    return [
        F.array(*(agg_fn(F.col(column)[axis]) for axis in axes)).alias(name)
        for name, agg_fn in (("lows", F.min), ("highs", F.max))
    ]


def _quantize_coordinate(axis: int, low: float | None, high: float | None) -> Column:
    """Quantize a coordinate to an integer from 1 to 2 ** 30 - 1, or 0 for null."""
    value = F.col("position")[axis]
    scaled = (value / 2 - low / 2) / (high / 2 - low / 2) if low != high else value * 0
    return F.zeroifnull(F.floor(scaled * (2**_COORDINATE_BITS - 2)) + 1)


def _colocate_groups(rows: DataFrame, max_bytes: float) -> DataFrame:
    """Give all rows in a small group the same position and ``tie`` so no split separates them.

    Identical rows in an oversized group are interchangeable, so row ids are safe tiebreakers.
    """
    doc_key, version_key = KEY
    groups = (
        rows.groupBy(version_key)
        .agg(
            F.count("*").alias("rows"),
            (F.sum("size") <= max_bytes).alias("is_light"),
            (F.count_distinct(doc_key) < F.count("*")).alias("has_repeats"),
            F.min(F.struct(doc_key, "position"))["position"].alias("shared"),
        )
        .filter("rows > 1")
        .drop("rows")
    )
    is_oversized = F.col("is_light").eqNullSafe(False)
    salt = F.when(
        is_oversized,
        F.when(F.col("has_repeats"), F.col("row")).otherwise(F.col(doc_key)),
    )
    joined = lookup(rows, groups, [version_key], match_nulls=False, row_id=["row"])
    return joined.withColumns(
        {
            "position": F.when(F.col("is_light"), F.col("shared")).otherwise(
                F.col("position")
            ),
            "tie": F.shiftrightunsigned(F.xxhash64(version_key, salt), 64 - _TIE_BITS),
        }
    ).drop("is_light", "has_repeats", "shared", "row")


def _partition_by_kd_tree(
    points: DataFrame, axes: range, shards: int, tolerance: float
) -> DataFrame:
    """Add the ``shard`` column. Each collect returns one row per node, so at most one per shard."""
    completed_levels, level = [], [_KdTreeNode(0, shards)]
    while True:
        routed = points.withColumn(
            "node", optimizer_barrier(_node_index(completed_levels))
        )
        if all(node.shards == 1 for node in level):
            return routed.withColumn(SHARD, _lookup_node(level)["first"])
        _choose_split_dimensions(routed, level, axes)
        while any(node.low <= node.high for node in level):
            _refine_splits(routed, level, tolerance)
        next_level = []
        for node in level:
            node.child = len(next_level)
            next_level += node.children()
        completed_levels, level = [*completed_levels, level], next_level


def _node_index(levels: list[list[_KdTreeNode]]) -> Column:
    """Traverse the completed levels and return each row's node index in the next level."""

    def child_index(node_index: Column, level: Column) -> Column:
        node = level[node_index]
        return node["child"] + F.when(_key(node) >= node["cut"], 1).otherwise(0)

    tree = [[asdict(node) for node in level] for level in levels]
    return F.aggregate(
        typed_literal(tree, f"array<array<{_NODE_TYPE}>>"), F.lit(0), child_index
    )


def _lookup_node(level: list[_KdTreeNode]) -> Column:
    return typed_literal([asdict(node) for node in level], f"array<{_NODE_TYPE}>")[
        F.col("node")
    ]


def _key(node: Column) -> Column:
    return F.shiftleft(F.col("position")[node["dimension"]], _TIE_BITS) + F.col("tie")


def _choose_split_dimensions(
    points: DataFrame, level: list[_KdTreeNode], axes: range
) -> None:
    boxes = points.groupBy("node").agg(
        F.sum("size").alias("bytes"), *_bounding_box("position", axes)
    )
    for box in boxes.collect():
        node = level[box.node]
        if node.shards > 1:
            widths = [high - low for low, high in zip(box.lows, box.highs, strict=True)]
            node.dimension = widths.index(max(widths))
            node.low = box.lows[node.dimension] << _TIE_BITS
            node.high = ((box.highs[node.dimension] + 1) << _TIE_BITS) - 1
            node.wanted = box.bytes * (node.shards // 2) / node.shards


def _refine_splits(
    points: DataFrame, level: list[_KdTreeNode], tolerance: float
) -> None:
    """Narrow each unresolved split to the histogram bin containing its target byte offset."""
    row_node, key = _lookup_node(level), F.col("key")
    bin_width = (
        F.call_function("div", row_node["high"] - row_node["low"], F.lit(_BINS)) + 1
    )
    byte_offset = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("low")
    ) - F.col("bytes")
    split_bins = (
        points.withColumn("key", _key(row_node))
        .filter(key.between(row_node["low"], row_node["high"]))
        .groupBy(
            "node",
            F.call_function("div", key - row_node["low"], bin_width).alias("bin"),
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .withColumn("wanted", row_node["wanted"] - byte_offset)
        .filter("wanted > 0 AND wanted <= bytes")
    )
    for split_bin in split_bins.collect():
        node = level[split_bin.node]
        node.low, node.high, node.wanted = (
            split_bin.low,
            split_bin.high,
            split_bin.wanted,
        )
        if split_bin.low == split_bin.high or split_bin.bytes <= 2 * tolerance:
            node.cut = (
                split_bin.high + 1
                if 2 * split_bin.wanted > split_bin.bytes
                else split_bin.low
            )
            node.low, node.high = 0, -1


def _with_slots(sharded: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows using hash blocks, so that no task has to sort a whole shard."""
    num_partitions = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = math.ceil(_SLOT_BLOCKS_PER_TASK * num_partitions / shards)
    sort_hash = F.shiftrightunsigned(F.xxhash64(*KEY, "tie"), 64 - _TIE_BITS)
    rows = sharded.withColumns(
        {"draw": sort_hash, "block": F.shiftright(sort_hash * num_blocks, _TIE_BITS)}
    )
    offset = F.sum("count").over(Window.partitionBy(SHARD).orderBy("block")) - F.col(
        "count"
    )
    offsets = (
        rows.groupBy(SHARD, "block")
        .count()
        .select(SHARD, "block", offset.alias("before"))
    )
    block_window = Window.partitionBy(SHARD, "block").orderBy("draw", *KEY)
    numbered = rows.withColumn("number", F.row_number().over(block_window))
    slot = F.col("before") + F.col("number") - 1
    return numbered.join(offsets, [SHARD, "block"]).withColumn("slot", slot)
