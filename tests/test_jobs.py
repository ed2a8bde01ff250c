"""Writing jobs, defect injection and approximate counts on the test estates."""

from __future__ import annotations

import inspect
from fractions import Fraction

from matchday.operators import audit, inject, resolution
from matchday.plans import jobs
from matchday.plans import layer as layer_jobs
from matchday.schemas import ESTATE_TABLES, SCHEMAS
from matchday.sources.estate import estate_ingest, load_estate, load_table
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_ingest_writes_exact_copies_and_reruns_cleanly(spark, scratch_dir):
    src = str(data_dir() / "odd")
    first = _rows(estate_ingest(spark, src, f"{scratch_dir}/estate"))
    second = _rows(estate_ingest(spark, src, f"{scratch_dir}/estate"))
    assert first == second
    for name in ESTATE_TABLES:
        written = spark.read.schema(SCHEMAS[name]).parquet(f"{scratch_dir}/estate/{name}")
        assert written.schema == SCHEMAS[name]
        assert _rows(written) == _rows(load_table(spark, src, name)), name
    by_table = {r[0]: r for r in first}
    assert by_table["access_scan"][3] > 0
    assert by_table["ticket_transfer"][2:] == (0, 0, 0)


def test_layer_build_replaces_previous_tables(spark, scratch_dir):
    e = load_estate(spark, str(data_dir() / "sf0.001"))
    counts = dict(layer_jobs.resolved_layer_build(e, f"{scratch_dir}/layer").collect())
    again = dict(layer_jobs.resolved_layer_build(e, f"{scratch_dir}/layer").collect())
    assert counts == again
    lazy = layer_jobs.build_layer(e)
    for name, df in lazy.tables().items():
        assert counts[name] == df.count()
        assert _rows(spark.read.parquet(f"{scratch_dir}/layer/{name}")) == _rows(df), name


def test_views_answer_sql(spark):
    e = load_estate(spark, str(data_dir() / "sf0.001"))
    counts = dict(layer_jobs.register_layer_views(spark, layer_jobs.build_layer(e)).collect())
    n = spark.sql("SELECT COUNT(*) FROM v_scan_resolved WHERE resolution LIKE 'unattributable%'").collect()[0][0]
    assert 0 < n < counts["v_scan_resolved"]


def test_inject_nulls_rate_and_stability(spark):
    scans = load_table(spark, str(data_dir() / "sf0.01"), "access_scan")
    a = inject.inject_nulls(scans, "ticket_identifier", "scan_id", 0.062, "ident")
    b = inject.inject_nulls(scans.repartition(5, "gate"), "ticket_identifier", "scan_id", 0.062, "ident")
    assert _rows(a) == _rows(b)
    share = audit.audit_missing_identifier(a).collect()[0]["pct"]
    assert 5.0 < share < 13.0


def test_label_round_trip_restores_everything(spark):
    lines = load_table(spark, str(data_dir() / "sf0.01"), "ticket_line")
    restored = inject.restored_labels(inject.inject_label_variants(lines)).collect()
    assert all(r["rows"] == r["restored"] for r in restored)
    weights = {r["category_canonical"]: r["rows"] for r in restored}
    total = sum(weights.values())
    assert abs(weights["Adult"] / total - 0.68) < 0.03


def test_seat_shares_take_exactly_k_per_match(spark):
    root = str(data_dir() / "sf0.01")
    lines, products, fans = (load_table(spark, root, n) for n in ("ticket_line", "product_catalogue", "fan"))
    season = lines.join(products.filter("product_type = 'SeasonTicket'").select("product_id"), "product_id", "left_semi").count()
    k = int(Fraction(1, 20) * season)
    shares = inject.sample_seat_shares(lines, products, fans)
    per_match = {r[0]: r[1] for r in shares.groupBy("product_id").count().collect()}
    matches = {r[0] for r in products.filter("product_type = 'Match'").select("product_id").collect()}
    assert set(per_match) == matches and set(per_match.values()) == {k}
    assert shares.select("ticket_line_id", "product_id").distinct().count() == shares.count()


def test_dense_index_numbers_fans_in_order(spark):
    fans = load_table(spark, str(data_dir() / "sf0.001"), "fan")
    indexed, n = inject.dense_index(fans.repartition(3), "fan_id")
    got = [r["fan_id"] for r in indexed.orderBy("_idx").collect()]
    assert n == len(got) and got == sorted(got)
    assert [r["_idx"] for r in indexed.orderBy("_idx").collect()] == list(range(n))


def test_approximate_counts_within_five_percent(spark):
    root = str(data_dir() / "sf0.01")
    lines = load_table(spark, root, "ticket_line")
    exact = audit.audit_label_cardinality(lines).collect()[0]
    approx = audit.label_cardinality_approx(lines).collect()[0]
    for col in ("labels_in_data", "actual_categories"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]
    products = load_table(spark, root, "product_catalogue")
    resolved = resolution.resolve_scans(load_table(spark, root, "access_scan"), lines, load_table(spark, root, "ticket_transfer"))
    att = resolution.fan_fixture_attendance(resolved)
    exact_reach = {r[0]: r[1] for r in att.groupBy("product_id").count().collect()}
    for r in resolution.fixture_reach_approx(products, resolved).collect():
        want = exact_reach.get(r["product_id"], 0)
        assert (r["attributed_fans"] == 0) if want == 0 else abs(r["attributed_fans"] - want) <= 0.05 * want


def test_late_transfers_are_counted_by_deciding_row(spark):
    root = str(data_dir() / "sf0.01")
    late = {r["resolution"]: r for r in resolution.late_transfer_resolutions(
        load_table(spark, root, "access_scan"), load_table(spark, root, "ticket_line"), load_table(spark, root, "ticket_transfer")
    ).collect()}
    assert set(late) <= {"resolved_seat_share", "resolved_transfer"}
    for r in late.values():
        assert r["after_scan"] + r["unknown"] <= r["rows"]


def test_every_query_runs_on_an_empty_estate(spark, tmp_path):
    root = str(tmp_path / "empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")]
    single_rows = {}
    for name in names:
        rows = getattr(jobs, name)(spark, root).collect()
        if len(rows) == 1:
            single_rows[name] = tuple(rows[0])
    assert single_rows["audit_missing_identifier"] == (0, None, None)
    assert single_rows["segment_impact"] == (None, None, None, None)
    assert single_rows["unattributable_in_window"] == (0, 0, None)
    assert single_rows["timestamp_parse_coverage"] == (0, 0, 0, 0)
    assert single_rows["audit_transfer_kinds"] == (None, None, 0)
    assert single_rows["missing_identifier_audit_stream"] == (0, None, None)
