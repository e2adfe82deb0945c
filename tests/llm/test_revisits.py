"""Tests for WARC parsing and revisit resolution. All captures and corruption are synthetic."""

import gzip
import io
import tracemalloc
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from epitally.llm.queries import crawl_revisits
from epitally.llm.revisits import canonical_url, resolve_revisits
from epitally.llm.warc import parse_warc, read_warc_files
from epitally.llm.warc_records import read_records
from tests.compare import collect_sorted_rows

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def make_warc_record(
    record_id, status, url="http://a/", second=0, headers=(), body=b"", fields=()
) -> bytes:
    """Build a WARC response record, or a revisit record if the status is 304 or None."""
    response = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""])
    block = response.encode() + body if status else b""
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status in (304, None) else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {datetime.fromtimestamp(second, UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, *fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(spark, records):
    content = lit(b"".join(records)).alias("content")
    return parse_warc(spark.range(0, 1, 1, 1).select(lit("f").alias("path"), content))


def test_reads_valid_records_exactly_and_reports_corruption(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 100_000
    first = make_warc_record("a", 200, headers=["X-Note: one", "\ttwo"], body=body)
    second = make_warc_record("b", 304)
    (tmp_path / "zipped").write_bytes(gzip.compress(first) + gzip.compress(second))
    (tmp_path / "cut").write_bytes(first + second[:-10])
    (tmp_path / "junk").write_bytes(b"<html>")
    records_df = read_warc_files(spark, str(tmp_path))
    actual = collect_sorted_rows(
        records_df, "problem", "record_id", "headers", "payload"
    )
    assert actual == [
        *[(None, "a", [("x-note", "one two")], body)] * 2,
        (None, "b", [], b""),
        ("a record does not start with its version", None, None, None),
        ("a record is cut off", None, None, None),
    ]


def make_corrupted_warc(packing: str) -> bytes:
    """Build a WARC file of 40 sequentially numbered valid records with corrupt data after every tenth."""
    rng = Random(5)
    valid_records = [
        make_warc_record(n, 200, body=rng.randbytes(rng.randrange(900)))
        for n in range(40)
    ]
    record = make_warc_record("lost", 200, body=rng.randbytes(500))
    if packing == "members":
        compressed = gzip.compress(record)
        corrupt_chunks = [
            gzip.compress(b"junk"),
            b"junk",
            compressed[:300],
            compressed[:-8] + bytes(8),
        ]
        valid_records = list(map(gzip.compress, valid_records))
    else:
        corrupt_chunks = [
            b"junk\r\n",
            record[:40],
            record[:400],
            record.replace(b"Length", b"Size"),
        ]
    parts = (
        b"".join(valid_records[10 * n : 10 * n + 10]) + chunk
        for n, chunk in enumerate(corrupt_chunks)
    )
    content = b"".join(parts)
    size = {"blocks": 700, "one member": len(content)}.get(packing)
    blocks = (
        [content[offset : offset + size] for offset in range(0, len(content), size)]
        if size
        else []
    )
    return b"".join(map(gzip.compress, blocks)) or content


@pytest.mark.parametrize("packing", ["plain", "members", "blocks", "one member"])
@pytest.mark.parametrize("range_bytes", [97, 1000, 10**6])
def test_byte_range_reads_yield_valid_and_corrupt_records_exactly_once(
    packing, range_bytes
):
    content = make_corrupted_warc(packing)
    actual = [
        record.get("record_id", "damage")
        for start in range(0, len(content), range_bytes)
        for record in read_records(io.BytesIO(content), "", start, start + range_bytes)
    ]
    assert actual == [
        record_id
        for n in range(40)
        for record_id in [str(n), "damage"][: 1 + (n % 10 == 9)]
    ]


def test_reads_large_file_with_bounded_memory():
    content = gzip.compress(make_warc_record("a", 200, body=bytes(100_000)) * 300)
    tracemalloc.start()
    assert sum(1 for _ in read_records(io.BytesIO(content))) == 300
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2_000_000


def test_reports_corrupt_record_and_resolves_subsequent_revisits(spark, tmp_path):
    etag_headers = ['ETag: "1"']
    revisits = [
        make_warc_record(f"r{n}", 304, second=n + 1, headers=etag_headers)
        for n in range(10)
    ]
    members = [
        make_warc_record("full", 200, headers=etag_headers, body=b"hi"),
        revisits[0],
        b"junk",
        *revisits[1:],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b%20.warc.gz").write_bytes(
        b"".join(map(gzip.compress, members))
    )
    resolved_df = crawl_revisits(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert (
        collect_sorted_rows(resolved_df, "outcome", "payload")
        == [("resolved", b"hi")] * 10
    )
    assert spark.read.parquet(f"{tmp_path}/out/reports/damaged_records").count() == 1
    split_df = read_warc_files(spark, f"{tmp_path}/in", range_bytes=300)
    partition_ids = collect_sorted_rows(split_df.select(spark_partition_id()))
    assert len(partition_ids) == len(members) and len(set(partition_ids)) > 3


def test_canonical_urls(spark):
    urls = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "<https://a:443/P?b=2&utm_source=x&a=1#top>": "https://a/P?a=1&b=2",
        "http://a:443/?utm_medium=x": "http://a:443/",
        " ": None,
        None: None,
    }
    result_df = spark.range(1).select(
        *[canonical_url(lit(url).cast("string")) for url in urls]
    )
    assert list(result_df.first()) == list(urls.values())


def test_resolves_latest_prior_response_across_time_buckets(spark):
    rng, statuses = Random(12), [200, 304, 304, 404]
    urls = [f"http://{host}/" for host in "aaabcd"]
    captures = [
        (f"r{n:03d}", rng.choice(statuses), rng.choice(urls), rng.randrange(400))
        for n in range(400)
    ]
    expected = []
    for record_id, status, url, capture_ts in captures:
        originals = [
            (ts, original_id)
            for original_id, code, uri, ts in captures
            if (code, uri) == (200, url)
        ]
        earlier = [
            (ts, original_id) for ts, original_id in originals if ts < capture_ts
        ]
        expected += [(record_id, max(earlier)[1] if earlier else None)] * (
            status == 304
        )
    resolved_df = resolve_revisits(
        parse_records(spark, [make_warc_record(*capture) for capture in captures]), 10
    )
    assert collect_sorted_rows(resolved_df, "record_id", "original_id") == expected


def test_checks_cache_validators_and_merges_headers(spark):
    stored_headers = ['ETag: "1"', "Last-Modified: Mon", "Content-Length: 2"]
    stored_headers += ["Link: a", "Link: b", "X-Hop: old"]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Link: c",
        "Connection: close, X-Hop",
        "X-Hop: 2",
    ]
    other_digest = ["WARC-Payload-Digest: sha1:B"]
    original = make_warc_record(
        "full",
        200,
        headers=stored_headers,
        body=b"hi",
        fields=["WARC-Payload-Digest: sha1:A"],
    )
    outcomes = {
        make_warc_record("a", 304, "HTTP://A:80#x", 1, revisit_headers): "resolved",
        make_warc_record(
            "b", 304, second=1, headers=['ETag: "2"', "Last-Modified: Mon"]
        ): "mismatch",
        make_warc_record(
            "c", 304, second=1, headers=["Last-Modified: Mon"]
        ): "resolved",
        make_warc_record(
            "d", 304, second=1, headers=["Last-Modified: Tue"]
        ): "mismatch",
        make_warc_record("e", 304, second=1): "unverified",
        make_warc_record(
            "f", None, second=1, fields=[REVISIT_PROFILE_HEADER, "WARC-Refers-To: full"]
        ): "resolved",
        make_warc_record(
            "g", 304, second=1, headers=revisit_headers, fields=other_digest
        ): "mismatch",
        make_warc_record("h", 304, second=0, headers=revisit_headers): "no_original",
        make_warc_record("i", 304, "", 1, revisit_headers): "no_original",
    }
    records_df = parse_records(
        spark, [original, original, *outcomes, *outcomes]
    ).withColumn("key", lit("x"))
    actual = collect_sorted_rows(
        resolve_revisits(records_df), "record_id", "outcome", "headers", "payload"
    )
    assert [outcome for _, outcome, _, _ in actual[::2]] == list(outcomes.values())
    retained_headers = [
        ("last-modified", "Mon"),
        ("content-length", "2"),
        ("x-hop", "old"),
    ]
    assert actual[0][2:] == (
        [*retained_headers, ("etag", 'W/"1"'), ("link", "c")],
        b"hi",
    )
    assert actual[2][2:] == (None, None)


def test_empty_crawl_returns_no_rows(spark):
    assert resolve_revisits(parse_records(spark, [])).isEmpty()
    assert parse_warc(
        spark.sql("SELECT string(NULL) AS path, binary(NULL) AS content")
    ).isEmpty()
