"""Read and write WARC files (ISO 28500), and build WARC records for web pages.

A record is two binary columns. `header` is every byte before the payload: the WARC fields and, for
an HTTP message, its status line and fields. `payload` is the rest of the block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from string import ascii_uppercase
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.llm.batches import SLICE_BYTES, Columns, map_partitions
from closewatch.llm.frames import materialize_to_parquet
from closewatch.operators.joins import salted_join
from closewatch.sources import folders

_RECORD_END = b"\r\n\r\n"
_GZIP_LEVEL = 4
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_BLOCK = re.compile(rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Raise `ValueError` if one is corrupt or truncated."""
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length = _CONTENT_LENGTH.search(fields)
        if not version.startswith(b"WARC/") or not length:
            raise ValueError(f"no WARC record starts with {fields[:60]!r}")
        block = stream.read(int(length[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"the record {fields[:120]!r} is not as long as it says")
        blank_line = _HTTP_BLOCK.search(fields) and _BLANK_LINE.search(block)
        payload_start = blank_line.end() if blank_line else 0
        yield fields + block[:payload_start], block[payload_start:]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with `file` and zero-based `position`."""

    def parse(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for batch in pieces:
            for content, file in zip(*batch.columns):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(b"\x1f\x8b"):
                    stream = io.BufferedReader(
                        gzip.GzipFile(fileobj=stream), SLICE_BYTES
                    )
                for position, (header, payload) in enumerate(parse_records(stream)):
                    rows.append((file.as_py(), position, header, payload))
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    files = spark.read.format("binaryFile").load(path).select("content", "path")
    return map_partitions(
        files, "file string, position long, header binary, payload binary", parse
    )


def _gzip_members(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each batch as concatenated gzip members, one per record, without the final zero byte.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero
    in the last member, an empty member is appended.
    """
    for batch in pieces:
        records = (record + _RECORD_END for record in batch.column(0).to_pylist())
        members = [gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records]
        if not members[-1].endswith(b"\0"):
            members.append(gzip.compress(b"", mtime=0))
        yield [[b"".join(members)[:-1]]]


def write_warc(records: DataFrame, output_dir: str, file_bytes: int = 64 << 20) -> None:
    """Atomically write `records` as `.warc.gz` files to the new directory `output_dir`.

    Each record is a separate gzip member so that indexers and replay tools can seek to it. A file
    holds up to about `file_bytes` before compression, with records over a megabyte counted as one
    megabyte. Null payloads are written as empty, and rows with a null header are skipped.
    """
    spark = records.sparkSession
    record_bytes = F.concat("header", F.coalesce("payload", F.lit(b"")))
    valid_records = records.filter("header IS NOT NULL").select(record_bytes)
    compressed = map_partitions(valid_records, "members binary", _gzip_members)

    def write(staging_dir: str) -> None:
        # The text writer passes bytes through unvalidated and uses Spark's commit protocol. It
        # requires a line separator, so use that to restore the zero byte stripped from each row.
        writer = compressed.select(F.col("members").cast("string")).write
        writer = writer.option("maxRecordsPerFile", max(1, file_bytes // SLICE_BYTES))
        writer.text(staging_dir, compression="none", lineSep="\0")
        fs, staging_path = folders.resolve(spark, staging_dir)
        for name in folders.children(spark, staging_dir):
            new_name = name.replace(".txt", ".warc.gz")
            if not fs.rename(
                staging_path.suffix(f"/{name}"), staging_path.suffix(f"/{new_name}")
            ):
                raise OSError(f"could not rename {name} in {staging_dir}")

    folders.publish_atomically(spark, output_dir, write)


def warc_field(name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing or empty."""
    fields = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def sha1_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the RFC 4648 Base32 encoding used by WARC."""
    parts = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
    return F.translate(
        digits, f"0123456789{ascii_uppercase[:22]}", f"{ascii_uppercase}234567"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header from `first_line`, the non-null `fields` and a trailing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def page_payload() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def page_headers(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build a `header` for each page, plus the payload's SHA-256 `digest` for response records.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: one row with the smallest
    `page_id` (nulls last) becomes the response, and the rest, including duplicate rows, become
    revisit records. Payloads are never shuffled.
    """
    payload = page_payload()
    page_digests = pages.select(
        "page_id",
        "url",
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("sha1"),
        F.sha2(payload, 256).alias("digest"),
        F.expr("concat('<urn:uuid:', uuid(), '>') AS record_id"),
    )
    page_digests = materialize_to_parquet(page_digests, "page-digests")
    first_id = F.expr(
        "min(struct(page_id IS NULL, page_id, url, record_id)).record_id AS first_id"
    )
    duplicates = (
        page_digests.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    is_revisit = F.coalesce(F.col("first_id") != F.col("record_id"), F.lit(False))
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_to_base32(F.col("sha1"))),
        "WARC-Refers-To": F.when(is_revisit, F.col("first_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return salted_join(page_digests, duplicates, ["digest"], "left").select(
        F.concat(_format_header("WARC/1.1", warc_fields), http)
        .cast("binary")
        .alias("header"),
        F.when(~is_revisit, F.col("digest")).alias("digest"),
    )


def list_pages(records: DataFrame) -> DataFrame:
    """List `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per record.

    Size and digest are computed from the payload. A revisit takes them from the response it
    references, whose page id is `refers_to`. They are null if that response is missing.
    """
    metadata = records.select(
        warc_field("Page-ID").cast("long").alias("page_id"),
        warc_field("WARC-Type").alias("record_type"),
        F.coalesce(warc_field("WARC-Refers-To"), warc_field("WARC-Record-ID")).alias(
            "response_id"
        ),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    metadata = materialize_to_parquet(metadata, "record-list")
    responses = metadata.filter("record_type = 'response'")
    revisits = salted_join(
        metadata.filter("record_type = 'revisit'").select(
            "page_id", "record_type", "response_id"
        ),
        responses.drop("record_type").withColumnRenamed("page_id", "refers_to"),
        ["response_id"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        sha1_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
