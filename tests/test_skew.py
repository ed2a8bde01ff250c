"""Hot keys: one barcode holding a third of all scans, and many scans without a barcode.

The skewed estate is derived from the sf0.01 tables: scans of one season ticket are repeated
under fresh scan ids, and further scans lose their barcode. Results must still equal the
plain rules row for row.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchday.operators import resolution
from matchday.plans import jobs
from matchday.schemas import ESTATE_TABLES, SCHEMAS
from matchday.sources.estate import load_table
from tests import plain_rules
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    src = str(data_dir() / "sf0.01")
    dst = str(tmp_path_factory.mktemp("skewed"))
    for name in ESTATE_TABLES:
        if name != "access_scan":
            load_table(spark, src, name).write.parquet(f"{dst}/{name}.parquet")
    scans = load_table(spark, src, "access_scan")
    hot = scans.filter(F.col("ticket_identifier").isNotNull()).orderBy("scan_id").limit(1).collect()[0]
    n = scans.count()
    top = scans.agg(F.max("scan_id")).collect()[0][0]
    copies = (
        spark.range(n // 2)
        .select(
            (F.col("id") + F.lit(top + 1)).alias("scan_id"),
            F.lit(hot["product_id"]).cast("long").alias("product_id"),
            F.lit(hot["ticket_identifier"]).alias("ticket_identifier"),
            F.lit(hot["scanned_at"]).alias("scanned_at"),
            F.lit(hot["gate"]).alias("gate"),
        )
    )
    blanks = (
        spark.range(n // 4)
        .select(
            (F.col("id") + F.lit(top + 1 + n)).alias("scan_id"),
            F.lit(hot["product_id"]).cast("long").alias("product_id"),
            F.lit(None).cast("string").alias("ticket_identifier"),
            F.lit(hot["scanned_at"]).alias("scanned_at"),
            F.lit(hot["gate"]).alias("gate"),
        )
    )
    scans.unionByName(copies).unionByName(blanks).write.parquet(f"{dst}/access_scan.parquet")
    return dst


@pytest.fixture(scope="module")
def plain(spark, skewed_root):
    rows = {t: load_table(spark, skewed_root, t).collect() for t in ("access_scan", "ticket_line", "ticket_transfer", "product_catalogue")}
    return rows, plain_rules.resolve(rows["access_scan"], rows["ticket_line"], rows["ticket_transfer"])


def test_resolution_with_and_without_forced_splits(spark, skewed_root, plain):
    tables = [load_table(spark, skewed_root, t) for t in ("access_scan", "ticket_line", "ticket_transfer")]
    expected = Counter((r["scan_id"], r["line"], r["fan"], r["outcome"]) for r in plain[1])
    for hot_rows in (None, 1):
        resolved = resolution.resolve_scans(*tables, hot_rows=hot_rows).select("scan_id", "ticket_line_id", "attendee_fan_id", "resolution")
        assert Counter(tuple(r) for r in resolved.collect()) == expected
    linked = resolution.link_scans(*tables[:2], hot_rows=1).select("scan_id", "ticket_line_id").distinct()
    assert {tuple(r) for r in linked.collect()} == {(r["scan_id"], r["line"]) for r in plain[1]}


def test_segments_for_every_window_size(spark, skewed_root, plain):
    rows, resolved = plain
    pairs = plain_rules.attendance(resolved)
    for r in jobs.segment_impact_by_window_size(spark, skewed_root).collect():
        both = plain_rules.compared(rows["product_catalogue"], rows["ticket_line"], rows["access_scan"], pairs, r.window_size).values()
        assert r[1:4] == (sum(not a for a, _ in both), sum(not b for _, b in both), sum(bool(a) and not b for a, b in both))


def test_scans_without_barcode_spread_over_partitions(spark, skewed_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        linked = resolution.link_scans(load_table(spark, skewed_root, "access_scan"), load_table(spark, skewed_root, "ticket_line"))
        parts = (
            linked.filter(F.col("ticket_identifier").isNull())
            .select(F.spark_partition_id().alias("p"))
            .groupBy("p")
            .count()
            .collect()
        )
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(parts) == shuffle_partitions
    assert max(r["count"] for r in parts) < 2 * sum(r["count"] for r in parts) / shuffle_partitions


def test_barcode_on_many_lines_spreads_over_partitions(spark):
    # Made-up rows for the test: one barcode reissued on 64 lines and scanned 500 times.
    lines = spark.createDataFrame(
        [(i, i, 10, "Match", 1, 3, 25.0, i, "Adult", "Adult", "hot") for i in range(64)], SCHEMAS["ticket_line"]
    )
    scans = spark.createDataFrame([(i, 10, "hot", "2025-09-01 14:00:00", "N1") for i in range(500)], SCHEMAS["access_scan"])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        linked = resolution.link_scans(scans, lines, hot_rows=8)
        counts = [r["count"] for r in linked.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()]
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sum(counts) == 64 * 500
    assert max(counts) < 0.5 * sum(counts)
