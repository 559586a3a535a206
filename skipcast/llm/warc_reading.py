"""Read WARC files into a DataFrame with one row per record."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

INVALID = "invalid"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
# Maps lowercase WARC header names to output columns.
_HEADER_TO_COLUMN = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-refers-to": "refers_to",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "content-type": "content_type",
    "warc-payload-digest": "declared_digest",
}
_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\n(?i:content-length):[ \t]*(\d{1,18})[ \t]*\r\n")
_CONTINUATION = re.compile(r"\r\n[ \t]+")
_BYTES_PER_BATCH = 8_000_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path``, one row per record with its file and uncompressed offset.

    Records are framed by Content-Length, so a payload may contain any bytes, even other records.
    HTTP blocks are split into ``http_head`` and ``payload``. A corrupt or truncated byte range is
    returned as the payload of an ``invalid`` record, and parsing resumes at the next record.

    Each file is read by a single task. ``.gz`` files are streamed, whether they have one gzip
    member or one per record. Other files are loaded into memory and must be smaller than 2 GB.
    """
    file_path = F.col("_metadata.file_path")
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    # Gzip files are not splittable, so their chunks arrive in order and can be reassembled.
    gzipped = spark.read.text(path, lineSep=_MAGIC.decode()).where(is_gzipped)
    uncompressed = spark.read.format("binaryFile").load(path).where(~is_gzipped)
    chunks = gzipped.select(file_path, F.col("value").cast("binary"))
    chunks = chunks.union(uncompressed.select(file_path, "content"))
    return chunks.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


class _ReadBuffer:
    """Buffer of one file's unconsumed bytes, filled on demand."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self.chunks = chunks
        self.data = bytearray()
        self.offset = 0

    def has(self, size: int) -> bool:
        while len(self.data) < size and (chunk := next(self.chunks, None)) is not None:
            self.data += chunk
        return len(self.data) >= size

    def find(self, token: bytes, start: int = 0) -> int:
        """Return the buffer index of ``token``, or of the end of the file if it is not found."""
        while (index := self.data.find(token, start)) < 0:
            start = max(start, len(self.data) - len(token))
            if not self.has(len(self.data) + 1):
                return len(self.data)
        return index

    def shows(self, token: bytes, position: int) -> bool:
        return self.has(position + len(token)) and self.data.startswith(token, position)

    def take(self, size: int) -> bytes:
        consumed = bytes(self.data[:size])
        del self.data[:size]
        self.offset += size
        return consumed


def _iter_records(buffer: _ReadBuffer) -> Iterator[dict]:
    while buffer.has(1):
        offset = buffer.offset
        if buffer.shows(_MAGIC, 0):
            header_size = buffer.find(_BLANK_LINE) + len(_BLANK_LINE)
            match = _CONTENT_LENGTH.search(buffer.data, 0, header_size)
            if match and buffer.shows(
                _BLANK_LINE, header_size + (block_size := int(match[1]))
            ):
                yield _parse_record(
                    buffer.take(header_size), buffer.take(block_size), offset
                )
                buffer.take(len(_BLANK_LINE))
                continue
        unparsed = buffer.take(buffer.find(_MAGIC, 1))
        if unparsed.strip():
            yield {
                "offset": offset,
                "record_type": INVALID,
                "concurrent_to": [],
                "payload": unparsed,
            }


def _parse_record(header: bytes, block: bytes, offset: int) -> dict:
    record = {"offset": offset, "concurrent_to": [], "payload": block}
    for line in _CONTINUATION.sub(" ", header.decode(errors="replace")).split("\r\n"):
        name, _, value = line.partition(":")
        name = name.lower()
        if name in _HEADER_TO_COLUMN:
            record[_HEADER_TO_COLUMN[name]] = value.strip()
        elif name == "warc-concurrent-to":
            record["concurrent_to"].append(value.strip())
    if record.get("content_type", "").lower().startswith("application/http"):
        http_head, _, record["payload"] = block.partition(_BLANK_LINE)
        record["http_head"] = http_head.decode(errors="replace")
    return record


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (file_path, chunk.as_py())
        for batch in batches
        for file_path, chunk in zip(
            batch.column(0).to_pylist(), batch.column(1), strict=True
        )
    )
    rows, batch_bytes = [], 0
    for file_path, file_chunks in groupby(chunks, key=lambda item: item[0]):
        buffer = _ReadBuffer(
            _MAGIC * bool(i) + data for i, (_, data) in enumerate(file_chunks)
        )
        for record in _iter_records(buffer):
            rows.append(record | {"file": file_path})
            batch_bytes += buffer.offset - record["offset"]
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
