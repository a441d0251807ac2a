"""Read and write web archives (WARC 1.1) as a table of chunks, so no record has to fit in memory.

A record spans one or more rows with the same ``record_id`` and a zero-based ``chunk_no``. Each row holds
part of the payload in ``data`` and repeats the record's WARC ``headers`` and its ``http_head``, the bytes
that precede the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrays import split_batches_by_size
from tillflow.llm.executors import (
    Batches,
    create_file,
    create_output_dir,
    map_arrow_batches,
    open_file,
)
from tillflow.workspace import materialize

CHUNK_BYTES = 1 << 20

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

# Custom WARC headers: the record's page ID and, for a revisit, the ID of the page that stores the payload.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

_ARCHIVE_SUMMARY_SCHEMA = pa.schema({"archive": pa.string(), "n_records": pa.int64()})
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunked WARC record from each ``page_id``, ``url`` and ``html``, for ``write_archives``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes
    a response record, and the others become revisit records without a payload. Only duplicate digests
    are joined to the pages, so payloads are not shuffled as long as there are few such digests.

    Null HTML becomes an empty payload, and a null URL omits the target URI header. Null IDs sort
    last, ties are broken by URL, and rows that are identical in all three columns produce duplicate
    records. Other columns are ignored, and empty input produces no chunks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = F.struct(
        F.isnull("page_id").alias("has_no_id"),
        "page_id",
        _escape_line_breaks(F.col("url")).alias("url"),
    )
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    originals = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisited = F.when(F.col("original") != F.col("page"), F.col("original"))
    records = hashed_pages.join(originals, "sha1", "left").select(
        "page",
        "sha1",
        revisited.alias("revisited"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload"), F.lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        F.when(revisited.isNull(), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("stored"),
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length("stored"), F.lit(1)), F.lit(chunk_bytes)
    )
    return records.select(
        _record_id(F.col("page")).alias("record_id"),
        _build_page_headers(captured_at).alias("headers"),
        "http_head",
        F.posexplode(
            F.transform(
                chunk_starts, lambda start: F.substring("stored", start, chunk_bytes)
            )
        ).alias("chunk_no", "data"),
    )


def _build_page_headers(captured_at: datetime) -> Column:
    page = F.col("page")
    revisited = F.col("revisited")
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(revisited),
        "WARC-Refers-To-Target-URI": revisited["url"],
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_HEADER: revisited["page_id"],
    }
    fields = {
        "WARC-Type": F.when(revisited.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        PAGE_ID_HEADER: page["page_id"],
        **{
            name: F.when(revisited.isNotNull(), value)
            for name, value in revisit_fields.items()
        },
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("bigint") + F.length("stored"),
    }
    headers = F.map_from_arrays(
        F.lit(list(fields)),
        F.array(*(value.cast("string") for value in fields.values())),
    )
    return F.map_filter(headers, lambda _, value: value.isNotNull())


def _record_id(page: Column) -> Column:
    """Return a deterministic, name-based UUID, so a revisit can derive the ID of the record it refers to."""
    hex_digest = F.md5(
        F.concat_ws(" ", "sha1", page["page_id"].cast("string"), page["url"])
    )
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hex digest to RFC 4648 base32, 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _escape_line_breaks(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def write_archives(
    chunks: DataFrame, output_dir: str, compression_level: int = 3
) -> DataFrame:
    """Write each partition to an archive with a gzip member per record; return ``archive`` and ``n_records``.

    A record's chunks must be contiguous and in order, as returned by ``build_page_records`` and
    ``read_archives``; a missing chunk fails the write. ``output_dir`` must be new or empty.
    """
    root = create_output_dir(chunks.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_batches_by_size(batches, "data", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        archive = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with create_file(archive) as stream:
            for first_chunk in itertools.chain([first_row], rows):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                for part in _serialize_record(first_chunk, rows):
                    stream.write(compressor.compress(part))
                stream.write(compressor.flush())
                record_count += 1
        yield pa.record_batch(
            [[archive], [record_count]], schema=_ARCHIVE_SUMMARY_SCHEMA
        )

    lines = F.transform(
        F.map_entries("headers"),
        lambda field: F.concat_ws(": ", field["key"], field["value"]),
    )
    warc_head = F.concat(
        F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n")
    ).cast("binary")
    content_length = F.map_values(
        F.map_filter("headers", lambda name, _: F.lower(name) == "content-length")
    )[0]
    parts = chunks.select(
        "record_id",
        "chunk_no",
        F.when(F.col("chunk_no") == 0, F.concat(warc_head, "http_head")).alias("head"),
        (content_length.cast("bigint") - F.length("http_head")).alias("payload_bytes"),
        "data",
    )
    return materialize(
        map_arrow_batches(parts, write_partition, _ARCHIVE_SUMMARY_SCHEMA)
    )


def _serialize_record(first_chunk: dict, rows: Iterator[dict]) -> Iterator[bytes]:
    """Yield the bytes of the record starting at ``first_chunk``, consuming its remaining chunks from ``rows``."""
    remaining_bytes = first_chunk["payload_bytes"]
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], rows)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        remaining_bytes -= len(chunk["data"])
        yield (chunk["head"] or b"") + chunk["data"] + (
            b"" if remaining_bytes else _END_OF_RECORD
        )
        if not remaining_bytes:
            return
    raise ValueError(
        f"The chunks of record {first_chunk['record_id']} are incomplete or out of order"
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` as ``CHUNK_SCHEMA`` rows, streaming each in one task.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative up to the end of the chunk,
    so they cover the whole payload when ``is_last`` is true. A record without a payload has one empty
    chunk. Payloads are returned as stored, without decoding HTTP encodings. The values of a repeated
    header field are joined by commas. A corrupt or truncated archive fails the read.
    """

    def read_partition(batches: Batches) -> Batches:
        for archive in (
            uri for batch in batches for uri in batch["file_path"].to_pylist()
        ):
            with open_file(archive) as file:
                stream = io.BufferedReader(file, _BATCH_BYTES)
                if stream.peek(2).startswith(_GZIP_MAGIC):
                    stream = gzip.GzipFile(fileobj=stream)
                yield from _to_record_batches(
                    _read_chunks(stream, archive, chunk_bytes)
                )

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(path)
    return map_arrow_batches(
        files.select("_metadata.file_path"), read_partition, CHUNK_SCHEMA
    )


def _read_chunks(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[dict]:
    version_lines = (
        line
        for line in iter(lambda: stream.readline(_MAX_HEADER_BYTES), b"")
        if line.strip()
    )
    for record_no, version in enumerate(version_lines):
        headers = _parse_headers(_read_header_block(stream, _MAX_HEADER_BYTES))
        normalized_headers = {name.lower(): value for name, value in headers.items()}
        if (
            not version.startswith(b"WARC/")
            or not normalized_headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"Record {record_no} of {archive} has no valid header")
        block_bytes = int(normalized_headers["content-length"])
        is_http = (
            normalized_headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        )
        http_head = (
            _read_header_block(stream, min(block_bytes, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        record = {
            "archive": archive,
            "record_no": record_no,
            "record_id": normalized_headers.get("warc-record-id"),
            "record_type": normalized_headers.get("warc-type"),
            "headers": list(headers.items()),
            "http_head": http_head,
        }
        payload_bytes = block_bytes - len(http_head)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_bytes)
            if len(data := stream.read(end - start)) < end - start:
                raise EOFError(f"{archive} ends within record {record_no}")
            digest.update(data)
            progress = {
                "bytes_so_far": end,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
            }
            yield {
                **record,
                "chunk_no": chunk_no,
                "is_last": end == payload_bytes,
                "data": data,
                **progress,
            }


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    for line in header_block.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _to_record_batches(chunks: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"]) + len(chunk["http_head"])
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one summary row per ``build_page_records`` record, using its last chunk from ``read_archives``.

    Size and digest come from the bytes read for a response, and from the headers for a revisit.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.regexp_extract(
        F.col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    ).cast("bigint")
    declared_digest = F.substring_index(headers["WARC-Payload-Digest"], ":", -1)
    return chunks.filter("is_last").select(
        headers[PAGE_ID_HEADER].cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID_HEADER].cast("bigint").alias("refers_to"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
    )
