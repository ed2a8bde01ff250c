"""Streaming jobs: the result after the feed is consumed equals the batch result, across restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchday.operators import audit, resolution
from matchday.schemas import SCHEMAS
from matchday.sources.estate import load_table
from matchday.streaming import feeds
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _split_feed(spark, src: Path, dst: str, table: str, parts: int) -> list[str]:
    """Copy the static tables and write ``table`` as ``parts`` files, latest fixtures first."""
    for name in ("ticket_line", "ticket_transfer", "product_catalogue"):
        load_table(spark, str(src), name).write.mode("overwrite").parquet(f"{dst}/static/{name}.parquet")
    feed = load_table(spark, str(src), table).withColumn("_b", F.pmod(F.xxhash64(*SCHEMAS[table].fieldNames()), F.lit(parts)))
    paths = []
    for b in range(parts):
        p = f"{dst}/parts/{b}"
        feed.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def _land(spark, part: str, dst: str, table: str) -> None:
    """Land one delivered file in the feed folder, as an export would."""
    spark.read.schema(SCHEMAS[table]).parquet(part).coalesce(1).write.mode("append").parquet(f"{dst}/static/{table}.parquet")


def test_scan_resolution_stream_equals_batch_across_restarts(spark, scratch_dir):
    src = data_dir() / "odd"
    parts = _split_feed(spark, src, scratch_dir, "access_scan", 4)
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    root = f"{scratch_dir}/static"
    _land(spark, parts[3], scratch_dir, "access_scan")
    first = feeds.scan_resolution_stream(spark, root, out, cp, max_files_per_trigger=1).count()
    assert first > 0
    for p in parts[:3]:
        _land(spark, p, scratch_dir, "access_scan")
    got = feeds.scan_resolution_stream(spark, root, out, cp, max_files_per_trigger=1)
    again = feeds.scan_resolution_stream(spark, root, out, cp)
    batch = resolution.resolve_scans(load_table(spark, str(src), "access_scan"), load_table(spark, str(src), "ticket_line"), load_table(spark, str(src), "ticket_transfer"))
    assert _rows(got) == _rows(batch)
    assert again.count() == batch.count()


def test_attendance_stream_emits_each_pair_once(spark, scratch_dir):
    src = data_dir() / "odd"
    parts = _split_feed(spark, src, scratch_dir, "access_scan", 3)
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    root = f"{scratch_dir}/static"
    for p in parts:
        _land(spark, p, scratch_dir, "access_scan")
        got = feeds.fixture_attendance_stream(spark, root, out, cp)
    batch = resolution.fan_fixture_attendance(
        resolution.resolve_scans(load_table(spark, str(src), "access_scan"), load_table(spark, str(src), "ticket_line"), load_table(spark, str(src), "ticket_transfer"))
    )
    assert _rows(got) == _rows(batch)
    assert got.count() == got.distinct().count()


def test_attendance_stream_joins_a_hot_barcode_once_per_fixture(spark, scratch_dir):
    src, root = str(data_dir() / "odd"), f"{scratch_dir}/static"
    for name in ("ticket_line", "ticket_transfer"):
        load_table(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    one = load_table(spark, src, "ticket_line").filter("length(ticket_identifier) > 0").first().ticket_identifier
    scans = spark.range(5000).select(F.col("id").alias("scan_id"), (F.col("id") % 2).alias("product_id"), F.lit(one).alias("ticket_identifier"), F.lit(None).cast("string").alias("scanned_at"), F.lit(None).cast("string").alias("gate"))
    scans.select(SCHEMAS["access_scan"].fieldNames()).coalesce(1).write.parquet(f"{root}/access_scan.parquet")
    assert not feeds.fixture_attendance_stream(spark, root, f"{scratch_dir}/out", f"{scratch_dir}/cp").isEmpty()
    # What passed on to the tickets is what the state remembers of the scans.
    states = [spark.read.format("statestore").option("operatorId", i).load(f"{scratch_dir}/cp/0") for i in (0, 1)]
    barcodes = next(s for s in states if "ticket_identifier" in s.schema["key"].dataType.fieldNames())
    assert barcodes.count() == 2


def test_late_tickets_link_in_any_order_of_arrival(spark, scratch_dir):
    src, root = str(data_dir() / "odd"), f"{scratch_dir}/static"
    parts = {t: [load_table(spark, src, t).filter(F.pmod(F.xxhash64(key), F.lit(3)) == i) for i in range(3)] for t, key in (("access_scan", "scan_id"), ("ticket_line", "ticket_line_id"))}
    linked, arrived = [], {t: [] for t in parts}
    spark.createDataFrame([], SCHEMAS["ticket_line"]).write.parquet(f"{root}/ticket_line.parquet")
    for table, i in [("access_scan", 0), ("access_scan", 1), ("ticket_line", 2), ("ticket_line", 0), ("access_scan", 2), ("access_scan", 0), ("ticket_line", 1)]:
        parts[table][i].coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        arrived[table].append(i)
        if len(arrived["access_scan"]) + len(arrived["ticket_line"]) in (2, 4, 7):
            found = _rows(feeds.late_ticket_link_stream(spark, root, f"{scratch_dir}/out", f"{scratch_dir}/cp", max_files_per_trigger=1))
            scans, lines = (load_table(spark, root, t) for t in ("access_scan", "ticket_line"))
            links = resolution.link_scans(scans, lines).filter("ticket_line_id IS NOT NULL").select("scan_id", "ticket_line_id", "product_id", "purchaser_fan_id").distinct()
            assert found == _rows(links)
            linked.append(len(found))
    assert linked[0] == 0 < linked[1] < linked[2]
    assert _runs(scratch_dir) == {"0"}


def test_waiting_scans_and_tickets_take_no_state_and_a_repeated_batch_adds_nothing(spark, scratch_dir):
    src, root = str(data_dir() / "odd"), f"{scratch_dir}/static"
    scans, lines = (load_table(spark, src, t) for t in ("access_scan", "ticket_line"))
    scans.coalesce(1).write.parquet(f"{root}/access_scan.parquet")
    for i in range(2):
        lines.filter(F.pmod("ticket_line_id", F.lit(2)) == i).coalesce(1).write.mode("append").parquet(f"{root}/ticket_line.parquet")
        links = _rows(feeds.late_ticket_link_stream(spark, root, f"{scratch_dir}/out", f"{scratch_dir}/cp"))
    assert links == _rows(scans.join(lines, "ticket_identifier").select("scan_id", "ticket_line_id", scans.product_id, "purchaser_fan_id").distinct())
    assert not Path(scratch_dir, "cp/0/state").exists()
    for name in ("1", ".1.crc"):  # as if the job had died before it noted that the batch is done
        Path(scratch_dir, "cp/0/commits", name).unlink()
    assert _rows(feeds.late_ticket_link_stream(spark, root, f"{scratch_dir}/out", f"{scratch_dir}/cp")) == links
    assert _runs(scratch_dir) == {"0"}
    Path(scratch_dir, "cp/0/state").mkdir()  # as a run that kept its rows in a state store
    assert _rows(feeds.late_ticket_link_stream(spark, root, f"{scratch_dir}/out", f"{scratch_dir}/cp")) == links
    assert _runs(scratch_dir) == {"0", "1"}


def _runs(folder: str, stream: str = "cp") -> set[str]:
    """The numbers of a stream's runs, from the names of their checkpoints."""
    return {p.name for p in Path(folder, stream).iterdir() if p.name.isdigit()}


@pytest.mark.parametrize("name", ["static", "with space+100%é"])
def test_streams_go_on_or_start_over_as_their_input_asks(spark, scratch_dir, name):
    src, root = str(data_dir() / "odd"), f"{scratch_dir}/{name}"
    for table in ("access_scan", "ticket_line", "ticket_transfer"):
        load_table(spark, src, table).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    streams = {"a": feeds.scan_resolution_stream, "b": feeds.fixture_attendance_stream, "c": feeds.missing_identifier_audit_stream, "d": feeds.late_ticket_link_stream}

    def run() -> dict:
        return {k: _rows(stream(spark, root, f"{scratch_dir}/out/{k}", f"{scratch_dir}/cp/{k}")) for k, stream in streams.items()}

    first = run()
    assert run() == first
    assert all(_runs(scratch_dir, f"cp/{k}") == {"0"} for k in streams)
    load_table(spark, src, "ticket_transfer").filter("product_id IS NOT NULL").coalesce(1).write.mode("overwrite").parquet(f"{root}/ticket_transfer.parquet")
    later = run()
    assert {k: len(_runs(scratch_dir, f"cp/{k}")) for k in streams} == {"a": 2, "b": 2, "c": 1, "d": 1}
    resolved = resolution.resolve_scans(*(load_table(spark, root, t) for t in ("access_scan", "ticket_line", "ticket_transfer")))
    assert later["a"] == _rows(resolved) != first["a"]
    assert later["b"] == _rows(resolution.fan_fixture_attendance(resolved)) != first["b"]


def test_audit_streams_resume_without_double_counting(spark, scratch_dir):
    src = data_dir() / "odd"
    parts = _split_feed(spark, src, scratch_dir, "access_scan", 3)
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    root = f"{scratch_dir}/static"
    for p in parts:
        _land(spark, p, scratch_dir, "access_scan")
        feeds.missing_identifier_audit_stream(spark, root, out, cp)
    got = feeds.missing_identifier_audit_stream(spark, root, out, cp)
    want = audit.audit_missing_identifier(load_table(spark, str(src), "access_scan"))
    assert _rows(got) == _rows(want)


def test_cashless_stream_equals_batch(spark, scratch_dir):
    src = data_dir() / "sf0.001"
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    got = feeds.cashless_audit_stream(spark, str(src), out, cp)
    want = audit.audit_missing_order_ref(load_table(spark, str(src), "cashless_transaction"))
    assert _rows(got) == _rows(want)


def test_empty_feed_gives_empty_audit(spark, scratch_dir):
    root = f"{scratch_dir}/empty"
    spark.createDataFrame([], SCHEMAS["access_scan"]).write.parquet(f"{root}/access_scan.parquet")
    got = feeds.missing_identifier_audit_stream(spark, root, f"{scratch_dir}/out", f"{scratch_dir}/cp").collect()
    assert [tuple(r) for r in got] == [(0, None, None)]


def test_streams_start_over_when_a_consumed_file_is_replaced(spark, scratch_dir):
    src, root = str(data_dir() / "odd"), f"{scratch_dir}/static"
    tables = ("access_scan", "ticket_line", "ticket_transfer", "cashless_transaction")

    def write(rows: int | None) -> None:
        for name in tables:
            table = load_table(spark, src, name)
            target = f"{root}/{name}.parquet"
            (table.limit(rows) if rows and name in ("access_scan", "cashless_transaction") else table).coalesce(1).write.mode("overwrite").parquet(target)

    def run() -> list:
        jobs = (feeds.scan_resolution_stream, feeds.fixture_attendance_stream, feeds.missing_identifier_audit_stream, feeds.cashless_audit_stream)
        return [_rows(job(spark, root, f"{scratch_dir}/out/{i}", f"{scratch_dir}/cp/{i}")) for i, job in enumerate(jobs)]

    write(20)
    run()
    write(None)
    scans, lines, transfers, cashless = (load_table(spark, src, t) for t in tables)
    resolved = resolution.resolve_scans(scans, lines, transfers)
    batch = [resolved, resolution.fan_fixture_attendance(resolved), audit.audit_missing_identifier(scans), audit.audit_missing_order_ref(cashless)]
    expected = [_rows(df) for df in batch]
    assert run() == expected
    assert run() == expected
