"""The index of visits and the daily audit parts against the jobs that read everything."""

from __future__ import annotations

import random

import pytest

from matchday.operators import audit, daily_audit, visits
from matchday.schemas import SCHEMAS
from matchday.sources.estate import Estate, load_estate
from tests.conftest import data_dir


def test_more_matches_than_one_word_holds(spark):
    products = spark.createDataFrame([(i, None, "Match", None) for i in range(1, 131)], SCHEMAS["product_catalogue"])
    bits = visits.match_bits(products)
    holders = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (None, 3, "c")], "fan_id long, ticket_line_id long, ticket_identifier string")
    scans = spark.createDataFrame([(64, "a"), (65, "a"), (130, "a"), (64, None), (999, "b")], "product_id long, ticket_identifier string")
    attendance = spark.createDataFrame([(1, 65), (3, 64), (3, 128), (None, 1)], "fan_id long, product_id long")
    index = visits.visit_index(bits, holders, scans, attendance)
    sets = spark.createDataFrame([("x", i) for i in (64, 65, 128, 130)] + [("y", 1)], "match_set string, product_id long")
    found = {tuple(r) for r in visits.visits_in_sets(index, bits, sets).collect()}
    assert found == {("x", 1, True, 3, 1), ("x", 3, False, 0, 2)}
    assert {tuple(r) for r in visits.segment_impact_by_set(index, bits, sets).collect()} == {("x", 4, 1, 1, 0, 0.0), ("y", 1, 2, 2, 0, 0.0)}
    nobody = visits.segment_impact_by_set(index.filter("NOT holder"), bits, sets).filter("match_set = 'x'").first()
    assert tuple(nobody) == ("x", 4, None, None, None, None)


@pytest.mark.parametrize("estate", ["sf0.01", "odd"])
def test_days_add_up_to_the_audit_of_everything(spark, scratch_dir, estate):
    e = load_estate(spark, str(data_dir() / estate))
    daily_audit.store_parts(daily_audit.daily_parts(e), scratch_dir)
    merged = {(r.check_name, r.metric): r.value for r in daily_audit.merged_audit(daily_audit.read_parts(spark, scratch_dir)).collect()}
    whole = {(r.check_name, r.metric): r.value for r in audit.audit_report(e).filter("check_name <> 'audit_catalogue_mix'").collect()}
    assert set(merged) == set(whole)
    for check, value in whole.items():
        assert merged[check] == (pytest.approx(value, rel=0.02) if check[0] == "audit_label_cardinality" else value), check


def test_a_day_is_replaced_alone(spark, scratch_dir):
    def scans(*rows) -> Estate:
        tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
        return Estate(**tables | {"access_scan": spark.createDataFrame([(i, 7, code, at, None) for i, (code, at) in enumerate(rows)], SCHEMAS["access_scan"])})

    def stored() -> dict:
        return {str(r.day): (r.scans, r.scans_without_identifier) for r in daily_audit.read_parts(spark, scratch_dir).collect()}

    first, second = "2025-09-01 14:00:00", "02/09/2025 14:00"
    daily_audit.store_parts(daily_audit.daily_parts(scans(("a", first), (None, first), (None, second), ("a", "soon"))), scratch_dir)
    assert stored() == {"2025-09-01": (2, 1), "2025-09-02": (1, 1), "None": (1, 0)}
    daily_audit.store_parts(daily_audit.daily_parts(scans(("a", second), ("b", second))), scratch_dir)
    assert stored() == {"2025-09-01": (2, 1), "2025-09-02": (2, 0), "None": (1, 0)}
