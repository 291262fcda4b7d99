"""Tests for WARC I/O and the content-addressed archive. Pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closewatch.llm import warc
from closewatch.llm.content_archive import ContentArchive
from closewatch.session import session_setting
from tests.builders import values
from tests.comparison import get_physical_plan

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def record(warc_type: str, content_type: str, block: bytes) -> bytes:
    fields = f"WARC-Type: {warc_type}\r\ncontent-type:{content_type}\r\nContent-Length:  {len(block)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"


def response(payload: bytes, server: bytes = b"a") -> bytes:
    message = b"HTTP/1.0 200 OK\r\nServer: %b\r\n\r\n%b" % (server, payload)
    return record("response", "application/http", message)


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def read_decompressed_warc(directory: Path) -> bytes:
    return b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(directory.glob("*.warc.gz"))
    )


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_writes_one_gzip_member_per_record_and_limits_file_size(spark, tmp_path):
    records = [response(bytes([n]) * 300_000) for n in range(12)] + [
        response(b"z" * (1 << 24))
    ]
    headers, payloads = zip(
        *warc.parse_records(io.BytesIO(response(b"") + b"".join(records)))
    )
    table = pa.table(
        {"header": [None, *headers], "payload": [b"stray", None, *payloads[1:]]}
    )

    warc.write_warc(
        spark.createDataFrame(table).coalesce(1), str(tmp_path / "out"), 1 << 20
    )

    files = [
        split_gzip_members(file.read_bytes())
        for file in sorted(tmp_path.glob("out/*.warc.gz"))
    ]
    assert [member for file in files for member in file if member] == [
        response(b""),
        *records,
    ]
    assert max(map(len, files)) <= 5


def test_round_trip_is_lossless_and_deduplicates_payloads(spark, tmp_path):
    binary_payload = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    first = (
        record("warcinfo", "text/plain", b"a\r\n\r\nb")
        + response(binary_payload)
        + response(b"")
    )
    second = (
        response(binary_payload, b"\xff")
        + response(b"z" * 3_000_000)
        + response(binary_payload) * 1200
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.warc").write_bytes(first)
    two_members = gzip.compress(second[:9]) + gzip.compress(second[9:])
    (tmp_path / "in" / "2.warc.gz").write_bytes(two_members)

    ContentArchive.of_records(
        warc.read_warc(spark, str(tmp_path / "in")), str(tmp_path / "store")
    )
    archive = ContentArchive(spark, str(tmp_path / "store"))
    warc.write_warc(
        archive.records().orderBy("file", "position"), str(tmp_path / "out")
    )

    assert values(archive.payloads, "length(payload)") == [
        6,
        len(binary_payload),
        3_000_000,
    ]
    assert read_decompressed_warc(tmp_path / "out") == first + second


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_duplicate_pages_become_revisit_records(spark, tmp_path, min_revisit_bytes):
    pages = {
        "page_id": [9, 4, 4, None, 1, 2],
        "html": ["é\r\n\r\n"] * 4 + [None, ""],
        "url": ["http://a.example/\r\nWARC-Type: forged", None, None, "", "u", "u"],
        **dict.fromkeys(("digest", "size", "header"), ["extra"] * 6),
    }
    pages_df = spark.createDataFrame(pa.table(pages))

    archive = ContentArchive.of_pages(
        pages_df, str(tmp_path / "store"), NOON, min_revisit_bytes
    )
    warc.write_warc(archive.records(), str(tmp_path / "out"))

    page_digest = digest("é\r\n\r\n")
    empty_digest = digest("")
    assert values(warc.list_pages(warc.read_warc(spark, str(tmp_path / "out")))) == [
        (None, 6, page_digest, "revisit", 4),
        (1, 0, empty_digest, "response", None),
        (
            2,
            0,
            empty_digest,
            *(("response", None) if min_revisit_bytes else ("revisit", 1)),
        ),
        (4, 6, page_digest, "response", None),
        (4, 6, page_digest, "revisit", 4),
        (9, 6, page_digest, "revisit", 4),
    ]
    written = read_decompressed_warc(tmp_path / "out")
    assert written.count(f"WARC-Payload-Digest: sha1:{page_digest}".encode()) == 4
    assert written.count("é".encode()) == 1 and written.count(b"\nWARC-Type") == 6


def test_payloads_use_bucketed_join_and_are_verified(spark, tmp_path):
    records = spark.createDataFrame(
        pa.table({"header": [b"h", b"i"], "payload": [b"one", None]})
    )
    archive = ContentArchive.of_records(records, str(tmp_path))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(archive.records())
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan

    altered = archive.payloads.withColumn("payload", F.lit(b"two"))
    for corrupted in (altered, archive.payloads.limit(0)):
        archive.payloads = corrupted
        with pytest.raises(Exception, match="lost or altered"):
            archive.records().collect()


@pytest.mark.parametrize(
    "content", [b"<html>", response(b"abc")[:-6], b"WARC/1.0\r\n\r\n"]
)
def test_rejects_malformed_warc(content):
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(content)))
