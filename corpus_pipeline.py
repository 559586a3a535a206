"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove repeated blocks of lines, drop near-duplicates, drop
documents that contain benchmark items, then tokenize and pack the rest. Every stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables. All stages
accept empty input, and all but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.llm import queries
from skipcast.llm.decontamination import drop_contaminated
from skipcast.llm.line_dedup import remove_repeated_blocks
from skipcast.llm.simhash import drop_near_duplicates
from skipcast.llm.toxicity import drop_toxic
from skipcast.queries.dataset import table
from skipcast.runtime.storage import stage


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``.

    Null and empty texts are kept.
    """
    return drop_toxic(docs, queries.train_lexicon(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen blocks of lines, keeping every row even if its text becomes empty."""
    deduplicated = remove_repeated_blocks(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster.

    Null and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH_SETTINGS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, queries.BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per packed chunk with its token ids.

    A null or empty text produces only the end token.
    """
    return queries.pack_training_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared storage."""
    df = table(spark, sf_dir, queries.DOCUMENTS)
    for name, transform in STAGES:
        df = stage(transform(spark, df, sf_dir), name)
    return df
