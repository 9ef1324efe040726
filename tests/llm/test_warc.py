"""Tests for writing indexed WARC archives and reading them back by byte range."""

import gzip
from pathlib import Path

import pytest

from starfold.llm import warc
from starfold.llm.warc import WarcArchive, coalesce_ranges, format_record, parse_record
from starfold.operators import skew
from starfold.sources.storage import TableStore
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# (page_id, url, html, refers_to), where refers_to is the expected target page of a revisit record.
PAGES = [
    *[
        (1, "http://a.example/", LARGE, 99),
        (99, "http://a.example/ü b\r\nc: d", LARGE, None),
        (None, "", LARGE, None),
    ],
    *[
        (2, None, SMALL, None),
        (3, None, SMALL, None),
        (4, "http://b.example/", None, None),
        (5, "u", "", None),
    ],
    *[
        (6, "u", "\r\n\r\nWARC/1.1\r\n\r\n", None),
        (7, "u", generate_text(0, 900_000), None),
        (99, "u", LARGE, None),
    ],
    *[(i // 2, "u", LARGE, 99) for i in range(20, 80)],
]


@pytest.fixture
def archive(spark, tmp_path):
    return WarcArchive(TableStore(spark, str(tmp_path / "web crawl")))


def test_round_trip_preserves_all_pages(spark, at_scale, archive, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 3_000)
    index_df = archive.write(documents(spark, [page[:3] for page in PAGES], SCHEMA))
    expected = [
        (*page, (html or "").encode(), ref_id, "revisit" if ref_id else "response")
        for *page, html, ref_id in PAGES
    ]
    columns = "page_id", "url", "payload", "refers_to", "record_type"
    assert_same_rows(archive.pages(index_df).select(*columns), expected)
    assert_same_rows(
        archive.pages(archive.index.filter("page_id IN (1, 2)")).select(*columns),
        expected[0:4:3],
    )

    files = {
        path.name: path.read_bytes()
        for path in Path(archive.store.folder, "records").glob("*.warc.gz")
    }
    entries = index_df.collect()
    assert len(files) > 3 and sum(map(len, files.values())) == sum(
        entry.length for entry in entries
    )
    for entry in entries:
        record = gzip.decompress(
            files[entry.file][entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert f"WARC-Payload-Digest: {entry.digest}\r\n".encode() in record
        assert entry.record_type == "response" or LARGE.encode() not in record


def test_revisits_match_brute_force_when_hot_payloads_exceed_broadcast_limit(
    spark, at_scale, archive, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_BYTES", 50_000)
    payloads = [
        generate_text(
            page_id % 2, 20_000 if page_id % 3 else 155 + page_id % 7
        ).encode()
        for page_id in range(90)
    ]
    pages_df = documents(
        spark,
        [(page_id, "u", payload.decode()) for page_id, payload in enumerate(payloads)],
        SCHEMA,
    )
    expected = []
    for page_id, payload in enumerate(payloads):
        later_duplicates = [
            i
            for i in range(page_id + 1, 90)
            if payloads[i] == payload and len(payload) >= 1_000
        ]
        expected.append((page_id, payload, max(later_duplicates, default=None)))
    assert_same_rows(
        archive.pages(archive.write(pages_df)).select(
            "page_id", "payload", "refers_to"
        ),
        expected,
    )


def test_unsupported_filesystem_fails_fast(spark, store, monkeypatch):
    monkeypatch.setattr(warc, "qualified_path", lambda *_: "wasb://archive/records")
    with pytest.raises(ValueError, match="must lie on one of"):
        WarcArchive(store)


def test_coalesces_only_nearby_byte_ranges():
    gap_end = 30 + warc.MAX_GAP_BYTES
    ranges = [
        (0, 10),
        (10, 10),
        (25, 5),
        (gap_end + 1, 10),
        (gap_end + 11, warc.WINDOW_BYTES),
    ]
    groups = coalesce_ranges(
        {"offset": offset, "length": length} for offset, length in ranges
    )
    assert [len(group) for group in groups] == [3, 1, 1]


def test_rejects_corrupt_record():
    page = {"page_id": 1, "url": "u", "payload": b"hello", "refers_to": None}
    _, record = format_record(page, "2024-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"hello"
    # The corruption is synthetic: a modified payload and a truncated record.
    for corrupt_record in (record.replace(b"hello", b"jello"), record[:-1]):
        with pytest.raises(ValueError, match="damaged"):
            parse_record(corrupt_record)


def test_round_trip_of_empty_table(spark, archive):
    assert archive.pages(archive.write(documents(spark, [], SCHEMA))).isEmpty()
