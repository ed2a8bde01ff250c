"""Resolution from tables stored by barcode: the same rows, and nothing is shuffled."""

from __future__ import annotations

from collections import Counter

import pytest

from matchday.operators import resolution
from matchday.plans import layer
from matchday.sources.estate import load_estate
from tests.conftest import data_dir


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_same_rows_without_a_shuffle(spark, scratch_dir, hot_rows):
    estate = load_estate(spark, str(data_dir() / "odd"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = layer.write_by_barcode(estate, scratch_dir, buckets=4, hot_rows=hot_rows)
        resolved = resolution.resolve_stored(*tables)
        plan = resolved._jdf.queryExecution().executedPlan().toString()
        found = Counter(tuple(r) for r in resolved.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert found == Counter(tuple(r) for r in resolution.resolve_scans(estate.access_scan, estate.ticket_line, estate.ticket_transfer).collect())
    assert tables[0].inputFiles() and len(tables[0].inputFiles()) <= 4


def test_a_rerun_replaces_the_tables(spark, scratch_dir):
    estate = load_estate(spark, str(data_dir() / "sf0.001"))
    for _ in range(2):
        scans, _ = layer.write_by_barcode(estate, scratch_dir, buckets=2)
    assert scans.count() == estate.access_scan.count()
