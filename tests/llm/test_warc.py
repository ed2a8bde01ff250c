"""WARC archives: exact round trips, revisits against plain rules, and archives written by other tools or damaged."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchday.llm import jobs, warc
from tests.conftest import data_dir

CAPTURE = "record_id string, url string, payload binary, digest string, refers_to string"
QUOTED = b"WARC/1.1\r\nWARC-Type: response\r\n\r\n"


@given(st.lists(st.sampled_from([b"a", b"\r\n", b"0\r\n\r\n", b"WARC/1.1\r\n", b"\xff"]), max_size=40), st.integers(1, 9))
def test_framing_round_trip(parts, chunk_bytes):
    payload = b"".join(parts)
    framed = warc.chunked(payload, chunk_bytes)
    assert warc.unchunked(framed) == payload
    assert b"WARC/1.1\r\n" not in framed
    assert warc.unchunked(framed[:-5]) is None


def test_broken_framing():
    assert warc.unchunked(b"3;name=x\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert [warc.unchunked(b) for b in (b"", b"4\r\nabc\r\n0\r\n\r\n", b"x\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n")] == [None] * 4


def _payloads(spark, folder):
    return sorted((r.record_id, r.record_type, r.url, r.refers_to, r.payload and bytes(r.payload), r.payload_bytes) for r in warc.read_archive(spark, folder).collect())


@pytest.mark.parametrize("split", [None, "3000"])
def test_archive_round_trip(spark, scratch_dir, split):
    texts = [b"", bytes(range(256)) * 50, QUOTED * 40, "é\r\n\r\n".encode() * 3000, b"x" * 99]
    rows = [(f"urn:x:{i}", f"http://x.invalid/{i} é", t, hashlib.sha1(t).hexdigest(), None) for i, t in enumerate(texts)]
    rows += [rows[1], ("urn:x:9", None, texts[1], rows[1][3], "urn:x:1"), ("urn:x:8", "http://x.invalid/WARC/1.1", None, hashlib.sha1().hexdigest(), None)]
    warc.write_archive(spark.createDataFrame(rows, CAPTURE).repartition(2), f"{scratch_dir}/a", 1000)
    folder = f"{scratch_dir}/a"
    if split:  # as plain files, read in many small parts
        plain = Path(scratch_dir, "plain")
        plain.mkdir()
        for i, file in enumerate(Path(folder).glob("*.gz")):
            (plain / f"{i}.warc").write_bytes(gzip.decompress(file.read_bytes()))
        folder = str(plain)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = _payloads(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(i, "response", (u or "").replace(" é", "%20%C3%A9") or None, None, t or b"", len(t or b"")) for i, u, t, _, r in rows if not r]
    assert found == sorted([*expected, ("urn:x:9", "revisit", None, "urn:x:1", None, len(texts[1]))])


def test_damaged_and_foreign_archives(spark, scratch_dir):
    def record(fields: str, block: bytes) -> bytes:
        return b"WARC/1.1\r\n" + f"{fields}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        record("WARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\n", b"software: x\r\n"),
        record("warc-type: response\r\nWARC-Record-ID: <plain>\r\n", http + b"abc"),
        record("WARC-Type: response\r\nWARC-Record-ID: <gap>\r\nWARC-Segment-Number: 1\r\n", http + b"a"),
        record("WARC-Type: continuation\r\nWARC-Record-ID: <g3>\r\nWARC-Segment-Origin-ID: <gap>\r\nWARC-Segment-Number: 3\r\nWARC-Segment-Total-Length: 21\r\n", b"b"),
        record("WARC-Type: continuation\r\nWARC-Record-ID: <s2>\r\nWARC-Segment-Origin-ID: <late>\r\nWARC-Segment-Number: 2\r\nWARC-Segment-Total-Length: 21\r\n", b"b"),
        record("WARC-Type: response\r\nWARC-Record-ID: <late>\r\nWARC-Segment-Number: 1\r\n", http + b"a"),
        record("WARC-Type: response\r\nWARC-Record-ID: <cut>\r\n", http + b"abcdef")[:-8],
    ]
    Path(scratch_dir, "x.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))  # a member for each record, as crawlers write them
    found = {r.record_id: r.payload and bytes(r.payload) for r in warc.read_archive(spark, f"{scratch_dir}/x.warc.gz").collect()}
    assert found == {"plain": b"abc", "gap": None, "late": b"ab", "cut": None}


@pytest.mark.parametrize("case", ["sf0.001", "odd"])
def test_pages_come_back(spark, scratch_dir, case):
    root = str(data_dir() / case)
    pages = spark.read.parquet(f"{root}/pages.parquet")
    largest = {}
    # Copies of some pages, made up for the test.
    more = pages.selectExpr("page_id + 1000000 * (1 + page_id % 5) AS page_id", "url", "html").where("page_id % 3 = 0")
    pages.unionByName(more).unionByName(pages.limit(3)).write.parquet(f"{scratch_dir}/pages.parquet")
    rows = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{scratch_dir}/pages.parquet").collect()]
    for page, html in rows:
        largest[html] = max(page, largest.get(html, page))
    expected = []
    for page, html in rows:
        first = page if len(html) < 1000 else largest[html]
        expected.append((page, len(html), hashlib.sha1(html).hexdigest(), "response" if page == first else "revisit", None if page == first else first))
    found = [tuple(r) for r in jobs.archived_pages(spark, scratch_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert any(r[4] for r in found)


def test_no_pages(spark, scratch_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert jobs.archived_pages(spark, scratch_dir).count() == 0
