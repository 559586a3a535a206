"""Write pages as WARC 1.1 archives with deduplicated payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.documents import ROW_COUNT, salted_join_groups
from skipcast.llm.expressions import let

PAGE = "page_id"
PAGE_FIELD = "page-id"

_LINE_END = "\r\n"
_RECORD_END = 2 * _LINE_END
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabet used by ``conv``, followed by the standard RFC 4648 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    captures_per_file: int = 50_000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of gzipped WARC files.

    Each page produces a request, a response with UTF-8 HTML, and a metadata record with its id.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets the response and the others get revisit records. Null HTML is written as empty, a null
    URL becomes ``about:blank`` and a null id sorts first. Duplicate rows share record ids and are
    read back as one capture.

    Uses Spark's text writer, so any file system is supported and executor failures leave no partial
    files. Files keep Spark's default names, and each is a single gzip member.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = F.replace(url, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(PAGE, url.alias("url"), payload.alias("payload"))
    df = df.withColumn("digest", payload_digest(F.col("payload")))
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct(PAGE, "url")).alias("original"),
            F.count("*").alias(ROW_COUNT),
        )
        .filter(F.col(ROW_COUNT) > 1)
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    (
        salted_join_groups(df, originals, "digest", [PAGE])
        .withColumn("capture", _record_id("capture", F.col(PAGE), F.col("url")))
        .select(_format_capture(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")))
        .write.option("maxRecordsPerFile", captures_per_file)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(path, compression="gzip", lineSep=_RECORD_END)
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""

    def to_base32hex(hex_digest: Column) -> Column:
        # Every ten hex digits (40 bits) map to eight base32 digits.
        parts = [
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        ]
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        let(F.sha1(payload), to_base32hex), _BASE32HEX_DIGITS, _BASE32_DIGITS
    )


def _record_id(role: str, page_id: Column, url: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its original response's id."""
    name_hash = F.md5(F.concat_ws(" ", F.lit(role), page_id, url, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_capture(date: str) -> Column:
    """Serialize a page's three records. Casting the payload to string preserves its bytes."""
    page_id = F.col(PAGE)
    url = F.col("url")
    original = F.col("original")
    is_revisit = original.isNotNull() & (original != F.struct(page_id, url))

    def format_record(
        record_type: Column, record_id: Column, block: Column, fields: dict[str, Column]
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": F.lit(date),
        }
        content_fields = {
            "WARC-Target-URI": url,
            **fields,
            "Content-Length": F.octet_length(block),
        }
        return F.concat(
            _format_header(F.lit("WARC/1.1"), common_fields | content_fields), block
        )

    def format_companion(record_type: str, content_type: str, block: Column) -> Column:
        fields = {
            "WARC-Concurrent-To": F.col("capture"),
            "Content-Type": F.lit(content_type),
        }
        return format_record(
            F.lit(record_type), _record_id(record_type, page_id, url), block, fields
        )

    target = F.regexp_extract(url, r"^[^/]*//[^/?#]*/?([^#]*)", 1)
    host = F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)
    request = _format_header(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    response_id = _record_id("capture", original[PAGE], original["url"])
    response_fields = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, response_id),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    return F.concat_ws(
        _RECORD_END,
        format_companion("request", "application/http; msgtype=request", request),
        format_record(
            F.when(is_revisit, "revisit").otherwise("response"),
            F.col("capture"),
            F.concat(_format_header(F.lit("HTTP/1.1 200 OK"), http_fields), body),
            response_fields,
        ),
        format_companion(
            "metadata", "application/warc-fields", _format_fields({PAGE_FIELD: page_id})
        ),
    )


def _format_header(start_line: Column, fields: dict[str, Column]) -> Column:
    return F.concat(
        start_line, F.lit(_LINE_END), _format_fields(fields), F.lit(_LINE_END)
    )


def _format_fields(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE_END))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)
