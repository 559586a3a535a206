"""Predefined ``query(spark, folder)`` functions over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.llm.decontamination import flag_contaminated
from skipcast.llm.documents import ID, TEXT
from skipcast.llm.embedding_dedup import embedding_components
from skipcast.llm.lexicon_fitting import fit_lexicon
from skipcast.llm.license_fitting import fit_license_model
from skipcast.llm.licenses import scan_licenses
from skipcast.llm.line_dedup import remove_repeated_blocks
from skipcast.llm.packing import pack_documents
from skipcast.llm.passage_dedup import remove_repeated_substrings
from skipcast.llm.sharding import assign_shards
from skipcast.llm.simhash import simhash_components
from skipcast.llm.tokenizing import tokenizer_file
from skipcast.llm.toxicity import Lexicon, score_toxicity
from skipcast.llm.warc_reading import read_records
from skipcast.llm.warc_transactions import (
    CAPTURE,
    assemble_transactions,
    resolve_revisits,
)
from skipcast.llm.warc_writing import PAGE, PAGE_FIELD, payload_digest, write_archives
from skipcast.queries.dataset import table
from skipcast.runtime.storage import new_scratch_folder

BENCHMARK = "benchmark"
DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
LABELS = "labels"
PAGES = "pages"

SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 2}
VOCABULARY = "word_bpe_49k.json"


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's component and neighbor count (same label, cosine similarity >= 0.98)."""
    return embedding_components(
        table(spark, folder, EMBEDDINGS), threshold=0.98, within="label"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license family from its license notices."""
    docs = _load_texts(spark, folder)
    return scan_licenses(docs, fit_license_model(docs)).drop(TEXT)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    return flag_contaminated(
        _load_texts(spark, folder), table(spark, folder, BENCHMARK)
    ).drop(TEXT)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives in shared storage, then read back an inventory."""
    path = new_scratch_folder(spark, "archives")
    write_archives(table(spark, folder, PAGES), path)
    return archive_inventory(spark, path)


def archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return each archived page's payload size, digest and, for revisits, the referenced page.

    Size and digest are computed from the stored bytes. ``is_intact`` is true if the computed
    digest matches the declared one.
    """
    payload = F.col("payload")
    page_field = F.regexp_extract(payload.cast("string"), rf"{PAGE_FIELD}: (\S+)", 1)
    records = read_records(spark, path).select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        "declared_digest",
        F.when(F.col("record_type") == "request", F.col("target_uri")).alias("url"),
        F.when(F.col("record_type") == "metadata", page_field.try_cast("bigint")).alias(
            PAGE
        ),
        F.when(F.col("record_type") == "response", payload_digest(payload)).alias(
            "digest"
        ),
        F.when(
            F.col("record_type") == "response", F.length(payload).cast("bigint")
        ).alias("bytes"),
    )
    captures = assemble_transactions(records).select(
        CAPTURE,
        F.get("metadata", 0)[PAGE].alias(PAGE),
        "request.url",
        *(
            f"response.{name}"
            for name in ("record_type", "refers_to", "declared_digest")
        ),
        "response.digest",
        "response.bytes",
    )
    inherited_columns = {name: F.col(name) for name in (PAGE, "digest", "bytes")}
    digest = F.coalesce("digest", "revisited.digest")
    return resolve_revisits(captures, F.col("refers_to"), inherited_columns).select(
        PAGE,
        F.coalesce("bytes", "revisited.bytes").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col(f"revisited.{PAGE}").alias("refers_to"),
        "url",
        F.concat(F.lit("sha1:"), digest)
        .eqNullSafe(F.col("declared_digest"))
        .alias("is_intact"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards, clustered by length, language and source.
    Sharding is size-based, not key-based, so ``grown_shard`` (after adding a shard) is null.
    """
    docs = table(spark, folder, DOCUMENTS)
    return assign_shards(docs, ["n_chars", "lang", "source"], shards=24).select(
        ID,
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate paragraphs and long passages, keeping the first occurrence."""
    cleaned = remove_repeated_substrings(_load_texts(spark, folder))
    return cleaned.withColumn(
        "has_repeats", F.expr("removed_paragraphs + removed_passages > 0")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate blocks of lines, keeping the first occurrence in the corpus."""
    return remove_repeated_blocks(_load_texts(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    return pack_training_documents(_load_texts(spark, folder)).drop("ids")


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids and add each chunk's CRC-32."""
    chunks = pack_documents(docs, tokenizer_file(VOCABULARY), end_id=1, capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        ID, "start", "length", checksum, "doc_tokens", "sequence_id", "offset", "ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = score_toxicity(_load_texts(spark, folder), train_lexicon(spark, folder))
    return scored.select(
        ID, _is_held_out().alias("held_out"), "score", "predicted", "hits"
    )


def train_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Fit the lexicon on the 80% training split of the labels."""
    return fit_lexicon(
        _load_texts(spark, folder), table(spark, folder, LABELS).filter(~_is_held_out())
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate component."""
    components = simhash_components(_load_texts(spark, folder), **SIMHASH_SETTINGS)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _load_texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, DOCUMENTS).select(ID, TEXT)


def _is_held_out() -> Column:
    return F.crc32(F.col(ID).cast("string").cast("binary")) % 5 == 0
