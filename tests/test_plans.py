"""Plan shape: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import inspect

import pytest

from matchday.plans import jobs
from tests.conftest import data_dir

# Jobs that write before they return; their returned frames read written tables back.
WRITERS = {
    "estate_ingest",
    "defect_audit_report",
    "resolved_layer_build",
    "full_estate_rebuild",
    "renewal_campaign_export",
    "scan_resolution_stream",
    "missing_identifier_audit_stream",
    "fixture_attendance_stream",
    "late_ticket_link_stream",
    "cashless_audit_stream",
    "register_layer_views",
    "payment_reconciliation_run",
    "person_timeline_build",
    "daily_audit_merge",
    "daily_defect_trend",
    "segment_impact_by_calendar",
    "resolve_scans_by_barcode",
}
LAZY = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.audit_missing_identifier(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<ticket_identifier:string>" in plan


def test_ticket_side_filters_reach_the_scan(spark):
    plan = _plan(jobs.resolve_scans(spark, str(data_dir() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(ticket_identifier)" in plan
    assert "IsNull(product_id)" in plan


def test_scans_shuffled_once_for_resolution(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.resolve_scans(spark, str(data_dir() / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(ticket_identifier" in line and "_salt" in line]
    assert len(scan_exchanges) == 1
    other_scan_keys = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "scan_id" in line]
    assert other_scan_keys == []


def depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


@pytest.mark.parametrize(
    "name", ["resolved_attendance", "compare_segments", "segment_impact", "segment_impact_report", "lapsed_only_in_naive", "credited_visits_by_others"]
)
def test_only_window_scans_are_shuffled(spark, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(getattr(jobs, name)(spark, str(data_dir() / "sf0.001"))).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for at, line in enumerate(lines):
        if "_salt" in line and "Exchange hashpartitioning(ticket_identifier" in line:
            below = []
            for other in lines[at + 1 :]:
                if depth(other) <= depth(line):
                    break
                below.append(other)
            assert any("LeftSemi" in x for x in below)
            break
    else:
        raise AssertionError("no scan shuffle found")
