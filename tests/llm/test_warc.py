"""Tests for writing, reading and assembling WARC records. All archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib

from skipcast.llm.queries import archive_inventory
from skipcast.llm.warc_reading import read_records
from skipcast.llm.warc_transactions import assemble_transactions
from skipcast.llm.warc_writing import write_archives
from tests.llm.support import (
    to_sorted_tuples,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import force_large_data_strategies

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_IDS = ("request.record_id", "response.record_id", "metadata.record_id")


def make_record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [f"WARC-Concurrent-To: <{target_id}>" for target_id in concurrent_to]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return b"\r\n\r\n".join([header.encode(), block, b""])


def test_write_read_round_trip_preserves_pages(spark, tmp_path):
    nested_record = make_record("response", "inner", block=b"x").decode()
    pages = [
        (1, "https://a.example/p?q#f", "<p>naïve 漢字 \x00</p>\r\n\r\n"),
        (2, "https://a.example/new line\r\nWARC-Type: x", nested_record),
        (3, None, None),
        (4, "", ""),
        (5, "https://b.example", random_text("long", 200_000)),
        *(
            (page_id, f"https://c.example/{page_id}", "same")
            for page_id in (None, 6, 7, 7, 8, 8)
        ),
    ]
    path = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)),
        path,
        captures_per_file=2,
    )

    refers_to = {3: 4, None: 8, 6: 8, 7: 8}
    expected = []
    for page_id, _, html in set(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in refers_to else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, refers_to.get(page_id), True)
        )
    assert to_sorted_tuples(
        archive_inventory(spark, path).drop("url").collect()
    ) == to_sorted_tuples(expected)

    captures = assemble_transactions(read_records(spark, path)).collect()
    first_capture = next(
        row for row in captures if row.metadata[0].payload == b"page-id: 1\r\n"
    )
    assert first_capture.request.http_head == "GET /p?q HTTP/1.1\r\nHost: a.example"
    assert first_capture.response.payload.decode() == pages[0][2]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "https://a.example", "x" * (page_id // 2 + 3)) for page_id in range(4)
    ]
    write_archives(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path / "a"), min_revisit_bytes=4
    )
    type_counts = (
        read_records(spark, str(tmp_path / "a")).groupBy("record_type").count()
    )
    assert dict(type_counts.collect()) == {
        "request": 4,
        "metadata": 4,
        "response": 3,
        "revisit": 1,
    }


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    binary = bytes(range(256)) + b"WARC/1.0\r\n"
    # Deliberately corrupt input: junk bytes, an incorrect Content-Length and a truncated file.
    bad_length = make_record("resource", "b", block=b"abc").replace(
        b"Length: 3", b"Length: 9"
    )
    truncated = make_record("resource", "d", block=b"abcdef")[:-7]
    parts = [make_record("resource", "a", block=binary), b"junk", bad_length]
    parts += [make_record("resource", "c"), truncated]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "empty.warc").write_bytes(b"")

    offsets = [len(b"".join(parts[:i])) for i in range(5)]
    record_types = ["resource", "invalid", "invalid", "resource", "invalid"]
    expected = list(
        zip(
            offsets,
            record_types,
            [binary, b"junk", bad_length, b"", truncated],
            strict=True,
        )
    )
    actual = read_records(spark, str(tmp_path)).select(
        "offset", "record_type", "payload"
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(2 * expected)


def test_assembles_captures_across_files_with_links_in_either_direction(
    spark, tmp_path
):
    records = [
        make_record("warcinfo", "info"),
        make_record("response", "r1"),
        make_record("request", "q1", "r1"),
        *2 * [make_record("metadata", "m1", "r1", "q1")],
        make_record("metadata", "m2", "q1"),
        make_record("revisit", "r2", "q2"),
        make_record("request", "q2"),
        make_record("metadata", "m3", "q2"),
        make_record("resource", "r3"),
        make_record("request", "q4", "lost"),
        make_record("metadata", "m4", "lost"),
        make_record("metadata", "m5"),
    ]
    for i in range(3):
        (tmp_path / f"{i}.warc").write_bytes(b"".join(records[i::3]))
    captures = assemble_transactions(read_records(spark, str(tmp_path)))
    ids = captures.select("capture_id", *RECORD_IDS)
    assert sorted(map(tuple, ids.collect())) == [
        ("<lost>", "<q4>", None, ["<m4>"]),
        ("<m5>", None, None, ["<m5>"]),
        ("<r1>", "<q1>", "<r1>", ["<m1>", "<m2>"]),
        ("<r2>", "<q2>", "<r2>", ["<m3>"]),
        ("<r3>", None, "<r3>", []),
    ]


def test_splits_capture_with_many_metadata_records_without_data_loss(spark, tmp_path):
    metadata_links = {f"m{i}": ("r1", "q1", "lost")[i % 3] for i in range(300)}
    records = [
        make_record("response", "r1"),
        make_record("request", "q1", "r1"),
        make_record("response", "r2"),
    ]
    records += [
        make_record("metadata", record_id, target)
        for record_id, target in metadata_links.items()
    ]
    records += 50 * [make_record("metadata", "repeated", "r2")]
    (tmp_path / "crowded.warc").write_bytes(b"".join(records))

    def collect_captures() -> list[tuple]:
        captures = assemble_transactions(
            read_records(spark, str(tmp_path)), metadata_per_row=20
        )
        return sorted(
            map(tuple, captures.select("capture_id", "part", *RECORD_IDS).collect())
        )

    rows = collect_captures()
    assert max(len(row[-1]) for row in rows) <= 40
    assert sorted(
        (record_id, row[0]) for row in rows for record_id in row[-1]
    ) == sorted(
        [
            (f"<{record_id}>", "<lost>" if target == "lost" else "<r1>")
            for record_id, target in metadata_links.items()
        ]
        + [("<repeated>", "<r2>")]
    )
    assert [row[:4] for row in rows if row[2] or row[3]] == [
        ("<r1>", 0, "<q1>", "<r1>"),
        ("<r2>", 0, None, "<r2>"),
    ]
    with force_large_data_strategies(spark):
        assert collect_captures() == rows
