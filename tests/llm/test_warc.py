"""Tests for reading and writing WARC files. All pages, URLs and malformed records are synthetic."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tillflow.llm.warc import (
    summarize_archived_pages,
    build_page_records,
    read_archives,
    write_archives,
)

LONG_PAYLOAD = generate_text(1, 5000)
WARC_LIKE_PAYLOAD = "ü\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (3, "https://a.example/", LONG_PAYLOAD),
    (2, "https://b.example/x y\r\nWARC-Type: forged", LONG_PAYLOAD),
    (None, None, LONG_PAYLOAD),
    (5, None, None),
    (6, "https://c.example/", ""),
    *[(7, "https://d.example/", WARC_LIKE_PAYLOAD)] * 2,
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"
    b"Note: folded\r\n  line\r\ncontent-length: 5\r\n\r\n\x00\xff\r\n\x01\r\n\r\n"
)


def make_warc_records(spark, pages, **options):
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    pages_df = with_conflicting_columns(
        make_df(spark, schema, [dict(zip(schema, page)) for page in pages])
    )
    return build_page_records(
        pages_df.coalesce(2), datetime(2026, 1, 27, tzinfo=UTC), **options
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_deduplicates_payloads_and_preserves_all_pages(spark, tmp_path):
    manifest_df = write_archives(
        make_warc_records(spark, PAGES, chunk_bytes=1000), str(tmp_path / "a b")
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(PAGES)
    payloads = [(html or "").encode() for _, _, html in PAGES]
    expected = Counter(
        (
            page[0],
            len(payload),
            digest(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for page, payload, original_id in zip(
            PAGES, payloads, [2, None, 2, None, 5, None, None]
        )
    )
    assert (
        Counter(
            collect_sorted_rows(
                summarize_archived_pages(read_archives(spark, str(tmp_path))).drop(
                    "n_chunks"
                )
            )
        )
        == expected
    )

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "a b").iterdir()
    ).decode()
    assert content.count(LONG_PAYLOAD) == 1
    assert "\nWARC-Type: forged" not in content
    assert set(re.findall(r"WARC-Refers-To: (\S+)", content)) < set(
        re.findall(r"WARC-Record-ID: (\S+)", content)
    )


def test_large_payload_is_chunked_with_running_digests_and_can_be_rewritten(
    spark, tmp_path
):
    write_archives(make_warc_records(spark, PAGES[:1]), str(tmp_path / "first"))
    write_archives(
        read_archives(spark, str(tmp_path / "first"), chunk_bytes=777),
        str(tmp_path / "second"),
    )
    chunks = read_archives(spark, str(tmp_path / "second"), chunk_bytes=4096).collect()
    payload = LONG_PAYLOAD.encode()
    assert [
        (chunk.chunk_no, chunk.data, chunk.digest_so_far, chunk.is_last)
        for chunk in chunks
    ] == [
        (
            start // 4096,
            payload[start : start + 4096],
            digest(payload[: start + 4096]),
            start + 4096 >= len(payload),
        )
        for start in range(0, len(payload), 4096)
    ]
    assert len({chunk.record_id for chunk in chunks}) == 1


def test_small_payloads_can_be_exempt_from_revisits(spark):
    chunks = make_warc_records(spark, PAGES, min_revisit_bytes=1).collect()
    assert {
        row.headers.get("Page-ID")
        for row in chunks
        if row.headers["WARC-Type"] == "revisit"
    } == {"3", None}


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_WARC * 2)
    first, second = read_archives(spark, str(tmp_path)).collect()
    assert (first.record_type, first.data, second.record_no) == (
        "resource",
        b"\x00\xff\r\n\x01",
        1,
    )
    assert (first.headers["WARC-Concurrent-To"], first.headers["Note"]) == (
        "<a>, <b>",
        "folded line",
    )


def test_raises_on_truncated_archive_or_missing_chunk(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:-6])
    with pytest.raises(Exception, match="ends within record 0"):
        read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="incomplete or out of order"):
        write_archives(
            make_warc_records(spark, PAGES[:1], chunk_bytes=1000).filter(
                "chunk_no != 2"
            ),
            str(tmp_path / "out"),
        )


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert write_archives(make_warc_records(spark, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
