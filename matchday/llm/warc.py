"""WARC archives: write captured payloads as response and revisit records, and read archives back.

Records go through Spark's text source, with the version line that opens every record as the line
separator. So tasks stream archives record by record, compressed ones included, and no file has to
fit into memory. A payload is framed in chunks, as a server sends it; a chunk also ends inside every
version line that a payload quotes, so that no block holds one whole.

A block longer than a segment is continued in records of their own. Reading groups the segments by
the record they continue, puts them in order, checks the total length and takes the chunks' framing
off. Only segmented records are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
_VERSION = b"WARC/1.1\r\n"
#: Keys that each group of equal payloads is dealt over, so that a large group doesn't meet in one task.
_SPREAD = 32


def refer_to_equal(captures: DataFrame, key: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the largest ``key`` among captures of an equal ``payload``, NULL for that one itself.

    Payloads under ``min_bytes`` refer to nothing. ``digest`` is added too, the payload's SHA-1 in
    hexadecimal. Rows that share the largest key all stay responses.
    """
    known = captures.withColumn("digest", F.sha1("payload")).withColumn("_lane", F.pmod(F.xxhash64(key), F.lit(_SPREAD)))
    groups = known.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max(key).alias("refers_to"), F.count(F.lit(1)).alias("_copies"))
    lanes = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SPREAD - 1).cast("long"))).alias("_lane")
    joined = known.join(groups.where("_copies > 1").select("digest", "refers_to", lanes), ["digest", "_lane"], "left")
    return joined.select(*captures.columns, "digest", F.when(~F.col("refers_to").eqNullSafe(F.col(key)), F.col("refers_to")).alias("refers_to"))


def chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    cuts = {*range(0, len(payload), chunk_bytes), *(m.start() + 4 for m in re.finditer(re.escape(_VERSION), payload)), len(payload)}
    borders = sorted(cuts)
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(borders, borders[1:], strict=False)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if its framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?", body[at:end])
        if not size:
            return None
        start, n = end + 2, int(size[1], 16)
        if n == 0:
            return b"".join(parts)
        at = start + n + 2
        if body[at - 2 : at] != b"\r\n":
            return None
        parts.append(body[start : start + n])
    return None


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in {"WARC-Type": kind, **fields, "Content-Length": len(block)}.items() if value is not None)
    return _VERSION + head.encode() + b"\r\n" + block


def _records(capture: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """A capture's records: one revisit, or one response and what continues it."""
    payload, name = capture["payload"] or b"", f"<{capture['record_id']}>"
    url = re.sub(r"[^!-~]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), capture["url"] or "")
    fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": f"<{url}>", "WARC-Payload-Digest": f"sha1:{capture['digest']}", "Content-Type": "application/http; msgtype=response"}
    if capture["refers_to"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", fields | {"WARC-Refers-To": f"<{capture['refers_to']}>", "WARC-Profile": profile}, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", fields, block)
        return
    yield _record("response", fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for n, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        total = len(block) if at + segment_bytes >= len(block) else None
        own = {"WARC-Record-ID": f"<{capture['record_id']}#{n}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": n, "WARC-Segment-Total-Length": total}
        yield _record("continuation", own, block[at : at + segment_bytes])


def write_archive(captures: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``record_id, url, payload, digest, refers_to`` as compressed WARC files to the new ``folder``.

    ``record_id`` is a URI without spaces. Captures with a ``refers_to`` become revisits of that
    record, without the payload. A NULL payload is an empty one. In URLs, white space, control
    characters and characters beyond ASCII are percent-encoded.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                records = [r for capture in batch.slice(i, 256).to_pylist() for r in _records(capture, capture["date"], segment_bytes)]
                yield pa.RecordBatch.from_pydict({"value": pa.array(records, pa.binary())})

    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("date")
    rows = captures.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "digest", "refers_to", date)
    records = rows.mapInArrow(written, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _field(name: str, of: str = "_head") -> Column:
    """The value of a named field, without angle brackets; NULL if it is missing."""
    return F.nullif(F.regexp_extract(of, rf"(?im)^{name}:[ \t]*<?([^\r\n]*?)>?[ \t]*\r?$", 1), F.lit(""))


@F.arrow_udf(BinaryType())
def _unchunked(bodies: pa.Array) -> pa.Array:
    return pa.array([None if b is None else unchunked(b) for b in bodies.to_pylist()], pa.binary())


def _after_head(block: Column, head: Column) -> Column:
    return F.substring(block, F.octet_length(head) + 5, F.octet_length(block))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of WARC files, with their payloads put together again.

    Returns ``record_id, record_type, url, refers_to, payload, payload_bytes, payload_digest``.
    Revisits have no payload; length and digest are those on record. The payload is NULL where
    segments are missing, lengths disagree or the chunks' framing is broken. Records of other types
    are left out. Archives that hold other archives unframed are not supported.
    """
    raw = spark.read.option("lineSep", _VERSION.decode()).text(path).where("value != ''")
    raw = raw.select(F.substring_index("value", "\r\n\r\n", 1).alias("_head"), F.col("value").cast("binary").alias("_record"))
    length = _field("Content-Length").try_cast("int")
    records = raw.select(
        _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("_digest"),
        _field("WARC-Segment-Origin-ID").alias("_origin"),
        _field("WARC-Segment-Number").try_cast("int").alias("_segment"),
        _field("WARC-Segment-Total-Length").try_cast("long").alias("_total"),
        F.substring(F.col("_record"), F.octet_length("_head") + 5, length).alias("_block"),
        length.alias("_length"),
    ).withColumn("_block", F.when(F.octet_length("_block") == F.col("_length"), F.col("_block")))
    named = ["record_id", "record_type", "url", "refers_to", "_digest"]
    blocks = records.where("_segment IS NULL").select(*named, "_block").unionByName(_reassembled(records.where("_segment IS NOT NULL"), named))
    blocks = blocks.where("record_type IN ('response', 'revisit')").withColumn("_http", F.substring_index(F.col("_block").cast("string"), "\r\n\r\n", 1))
    body, is_chunked = _after_head(F.col("_block"), F.col("_http")), F.lower(_field("Transfer-Encoding", "_http")) == "chunked"
    bodies = blocks.select(*named, "_http", F.when(F.col("record_type") == "response", body).alias("_body"), F.coalesce(is_chunked, F.lit(False)).alias("_chunked"))
    bodies = bodies.withColumn("payload", F.when(F.col("_chunked"), _unchunked(F.when(F.col("_chunked"), F.col("_body")))).otherwise(F.col("_body")))
    return bodies.select(
        "record_id",
        "record_type",
        "url",
        "refers_to",
        "payload",
        F.coalesce(F.octet_length("payload").cast("long"), _field("Content-Length", "_http").try_cast("long")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("_digest")).alias("payload_digest"),
    )


def _reassembled(segments: DataFrame, named: list[str]) -> DataFrame:
    """One row for each first segment, with the block that it and its continuations make; NULL if they don't fit."""
    first = F.col("_segment") == 1
    groups = segments.groupBy(F.coalesce("_origin", "record_id").alias("_of")).agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in named],
        F.count_if(first).cast("int").alias("_times"),
        F.max("_total").alias("_total"),
        F.array_sort(F.collect_set(F.struct("_segment", "_block"))).alias("_parts"),
    )
    block = F.array_join(F.transform("_parts", lambda p: p["_block"].cast("string")), "").cast("binary")
    in_order = F.transform("_parts", lambda p: p["_segment"]) == F.sequence(F.lit(1), F.size("_parts"))
    whole = groups.where("_times > 0").select(*named, "_times", "_total", F.when(in_order, block).alias("_block"))
    fits = F.when(F.octet_length("_block") == F.col("_total"), F.col("_block"))
    return whole.select(*named, F.explode(F.array_repeat(fits, F.col("_times"))).alias("_block"))
