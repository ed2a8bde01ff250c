"""Laws that hold on any estate: counts reconcile, round trips restore, keys behave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchday.operators import cleaning, inject, resolution
from matchday.plans import jobs
from matchday.sources.estate import load_estate
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def estate(spark, request):
    return load_estate(spark, str(data_dir() / request.param))


def test_breakdown_sums_to_resolved_rows(estate):
    resolved = resolution.resolve_scans(estate.access_scan, estate.ticket_line, estate.ticket_transfer)
    total = sum(r["n"] for r in resolution.resolution_breakdown(resolved).collect())
    assert total == resolved.count()
    assert resolved.count() >= estate.access_scan.count()


def test_one_row_per_scan_when_keys_are_unique(estate):
    lines = estate.ticket_line.dropDuplicates(["ticket_identifier"])
    transfers = estate.ticket_transfer.filter(F.col("ticket_line_id").isNotNull())
    wholes = transfers.filter(F.col("product_id").isNull()).dropDuplicates(["ticket_line_id"])
    shares = transfers.filter(F.col("product_id").isNotNull()).dropDuplicates(["ticket_line_id", "product_id"])
    resolved = resolution.resolve_scans(estate.access_scan, lines, wholes.unionByName(shares))
    assert resolved.count() == estate.access_scan.count()


def test_coverage_parts_sum_to_total(estate):
    row = cleaning.timestamp_parse_coverage(cleaning.clean_transactions(estate.ticket_payment)).collect()[0]
    assert row["parsed"] + row["zero_dates"] + row["unparsed"] == row["total"] == estate.ticket_payment.count()


def test_datetime_round_trip_laws(estate):
    encoded = inject.scramble_timestamps(cleaning.clean_scan_times(estate.access_scan), "scanned_at_clean", "scan_id")
    got = {r["mode"]: r for r in inject.restored_datetimes(encoded).collect()}
    assert set(got) == set(range(7))
    for mode in range(5):
        assert got[mode]["exact"] == got[mode]["rows"], mode
    assert got[5]["exact"] + got[5]["to_minute"] == got[5]["rows"]
    assert got[6]["nulled"] == got[6]["rows"]


def test_label_round_trip_law(estate):
    for r in inject.restored_labels(inject.inject_label_variants(estate.ticket_line)).collect():
        assert r["restored"] == r["rows"]


def test_attendance_ignores_redelivered_copies(estate):
    resolved = resolution.resolve_scans(estate.access_scan, estate.ticket_line, estate.ticket_transfer)
    once = resolution.resolve_scans(estate.access_scan.dropDuplicates(), estate.ticket_line, estate.ticket_transfer)
    a = {tuple(r) for r in resolution.fan_fixture_attendance(resolved).collect()}
    b = {tuple(r) for r in resolution.fan_fixture_attendance(once).collect()}
    assert a == b


@pytest.mark.parametrize(
    "name", ["clean_transactions", "audit_uncastable_dates", "segment_impact_report", "scramble_timestamps", "sample_transfers"]
)
def test_results_do_not_depend_on_ansi_mode(spark, name):
    root = str(data_dir() / "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = sorted((tuple(r) for r in getattr(jobs, name)(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]
