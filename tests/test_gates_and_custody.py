"""Hand-overs in time, arrival peaks and suggestions on hand-made rows. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from matchday.operators import custody, gates, suggestions
from matchday.schemas import SCHEMAS
from matchday.sources.estate import load_table
from tests.conftest import data_dir


def _table(spark, name, rows, columns):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(dict(zip(columns, r, strict=True)).get(f) for f in fields) for r in rows], SCHEMAS[name])


def _scans(spark, rows):
    return _table(spark, "access_scan", rows, ("scan_id", "product_id", "ticket_identifier", "scanned_at", "gate"))


def test_the_latest_hand_over_before_the_scan_decides(spark):
    day = "2025-09-0{} 12:00:00".format
    lines = _table(spark, "ticket_line", [(1, "a", 10), (2, "b", 20), (3, "c", None)], ("ticket_line_id", "ticket_identifier", "purchaser_fan_id"))
    moves = [
        (1, None, 11, day(2)), (1, None, 12, day(4)), (1, None, 13, day(4)), (1, 7, 14, day(5)), (1, 8, 15, day(1)), (1, None, None, day(5)),
        (2, None, 21, "soon"), (2, 7, 22, "04/09/2025 12:00"), (2, 7, 23, None),
    ]
    moves = _table(spark, "ticket_transfer", moves + moves[:2], ("ticket_line_id", "product_id", "to_fan_id", "transferred_at"))
    scans = [
        (1, 7, "a", day(1), 10), (2, 7, "a", day(2), 11), (3, 7, "a", day(3), 11), (4, 7, "a", day(4), 13), (5, 7, "a", day(6), 14), (6, 7, "a", "x", 14), (7, 8, "a", day(1), 15),
        (8, None, "a", day(6), 13), (9, 7, "b", day(3), 23), (10, 7, "b", day(5), 22), (11, 9, "b", day(1), 21), (12, 7, "c", day(1), None), (13, 7, "z", day(1), None), (14, 7, None, None, None),
    ]
    table = _scans(spark, [(i, p, b, at, None) for i, p, b, at, _ in scans + scans[:4]])
    for hot_rows in (None, 2):  # also with busy tickets dealt over several lanes
        found = {r.scan_id: r.attendee_fan_id for r in custody.holders_at_entry(table, lines, moves, hot_rows).collect()}
        assert found == {s[0]: s[-1] for s in scans}


def test_busy_tickets_split_without_changing_anything(spark):
    tables = [load_table(spark, str(data_dir() / "odd"), t) for t in ("access_scan", "ticket_line", "ticket_transfer")]
    whole, split = ({tuple(r) for r in custody.holders_at_entry(*tables, hot_rows).collect()} for hot_rows in (None, 1))
    assert whole == split and len(whole) > 100


def test_peaks_start_at_any_second_and_end_before_their_length(spark):
    products = spark.createDataFrame([(7, None, "Match", None), (8, None, "Parking", None)], SCHEMAS["product_catalogue"])
    times = ["10:00:01", "10:14:59", "10:15:01", "10:29:59", "10:30:00", "11:00:00", None]
    rows = [(i, 7, None, t and f"2025-09-01 {t}", " north ") for i, t in enumerate(times)]
    rows += [(20, 7, "a", None, None), (21, 8, "a", "2025-09-01 10:00:00", "N"), rows[0], (22, 7, "a", "2025-09-01 09:59:59", "NORTH")]
    found = {r.gate: tuple(r)[2:] for r in gates.gate_arrival_peaks(_scans(spark, rows), products).collect()}
    assert found == {"NORTH": (8, 1, 3, dt.datetime(2025, 9, 1, 10, 15, 1)), None: (1, 1, 0, None)}


def test_label_suggestions(spark):
    labels = ["adlt", "ADLT ", "YOUTHS!", "SENIO", "xyz", "", None, "Adult", "ＡDULT", "JEUN"]
    lines = _table(spark, "ticket_line", [(i, x) for i, x in enumerate(labels)], ("ticket_line_id", "category_label"))
    found = {tuple(r) for r in suggestions.unmapped_label_suggestions(lines).collect()}
    assert found == {("ADLT", 2, 1, "Adult"), ("YOUTHS!", 1, 2, "Youth"), ("SENIO", 1, 1, "Senior"), ("XYZ", 1, None, None), ("ＡDULT", 1, 1, "Adult"), ("JEUN", 1, 1, "Youth")}
    tied = suggestions.unmapped_label_suggestions(lines, {"x": ("ADL",), "y": ("DLT",)}).where("label = 'ADLT'").first()
    assert tuple(tied) == ("ADLT", 2, 1, None)


def test_orphan_barcodes(spark):
    lines = [(1, "ABC1"), (2, "ABC2"), (3, "XYZ9 "), (4, "KLM"), (5, "KLM"), (6, "é12"), (7, None), (8, " ")]
    lines = _table(spark, "ticket_line", lines, ("ticket_line_id", "ticket_identifier"))
    codes = ["ABC3", "XYZ9", "XYZ8", "KLM ", "KLN", "e12", "abc1", "ABC", "", "ABC1", "BAC1"]
    scans = _scans(spark, [(i, 7, c, None, None) for i, c in enumerate(codes)] + [(0, 7, "ABC3", None, None), (50, 7, "XYZ8", None, None)])
    found = {r.ticket_identifier: tuple(r)[1:] for r in suggestions.orphan_barcode_candidates(scans, lines).collect()}
    assert found == {
        "ABC3": (1, 1, 2, None), "XYZ9": (1, 0, 1, 3), "XYZ8": (2, 1, 1, 3), "KLM ": (1, 0, 2, None), "KLN": (1, 1, 2, None), "e12": (1, 1, 1, 6),
        "abc1": (1, None, 0, None), "ABC": (1, None, 0, None), "": (1, None, 0, None), "BAC1": (1, None, 0, None),
    }


def test_orphans_are_compared_without_broadcasting_readings_or_tickets(spark):
    lines = _table(spark, "ticket_line", [(1, "ABC1"), (2, "é12")], ("ticket_line_id", "ticket_identifier"))
    found = suggestions.orphan_barcode_candidates(_scans(spark, [(1, 7, "ABC3", None, None)]), lines)
    steps = [x.strip(" :+-") for x in found._jdf.queryExecution().executedPlan().toString().splitlines()]
    sent = [next(x for x in steps[i + 1 :] if not x.startswith(("Project", "Filter"))) for i, x in enumerate(steps) if x.startswith("BroadcastExchange")]
    # Only what is summed up may be sent whole: the characters by length, and the candidates by orphan.
    assert sent and all("collect_list" in x or "min(struct" in x for x in sent), sent
