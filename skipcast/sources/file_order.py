"""Row numbering that preserves source file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.lookup import lookup
from skipcast.operators.ordered_groups import scan_table
from skipcast.operators.scans import Scan
from skipcast.runtime.storage import materialize

FILE_PATH = "_file_path"


def add_row_numbers(source_df: DataFrame, output_col: str, per_file: bool) -> DataFrame:
    """Add ``FILE_PATH`` and a 1-based row number, per file or across all files in path order.

    Spark reads files in blocks and assigns consecutive ids within each block, so the row number
    is that id plus a per-block offset. This avoids sorting the rows themselves.
    """
    block_keys = [FILE_PATH, "_block_start"]
    indexed_df = materialize(
        source_df.withColumns(
            {
                FILE_PATH: F.col("_metadata.file_path"),
                "_block_start": F.col("_metadata.file_block_start"),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    partition_cols, order_cols = (
        (block_keys[:1], block_keys[1:]) if per_file else ([], block_keys)
    )
    offsets = scan_table(block_stats, partition_cols, order_cols, _block_offset)
    joined_df = lookup(
        indexed_df,
        offsets.select(*block_keys, "_offset"),
        block_keys,
        row_id=["_serial"],
    )
    numbered_df = joined_df.withColumn(output_col, F.col("_serial") + F.col("_offset"))
    return numbered_df.drop("_block_start", "_serial", "_offset")


def _block_offset(scan: Scan) -> dict[str, Column]:
    return {"_offset": scan.sum_before(F.col("rows")) - F.col("first") + 1}
