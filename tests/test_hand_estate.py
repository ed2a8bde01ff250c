"""A hand-sized estate that reaches every resolution outcome and both segment definitions.

All rows are made up for the test. Expected values are worked out by hand from the rules:
share beats whole transfer beats purchaser; unlinkable scans are kept; the window is the four
latest matches by catalogue date.
"""

from __future__ import annotations

import pytest

from matchday.operators import audit, cleaning, resolution
from matchday.plans import layer as layer_jobs
from matchday.schemas import SCHEMAS
from matchday.sources.estate import Estate


def _catalogue():
    return [
        (500, "Season", "SeasonTicket", "2025-08-01"),
        (10, "M10", "Match", "2025-09-01"),
        (20, "M20", "Match", "2025-09-08"),
        (30, "M30", "Match", "2025-09-15"),
        (40, "M40", "Match", "2025-09-22"),
        (50, "M50", "Match", "2025-09-29"),
        (51, "P50", "Parking", "2025-09-29"),
    ]


def _lines():
    # ticket_line_id, transaction_id, product_id, product_type, status, operation, price, purchaser, label, canonical, identifier
    return [
        (1, 1, 500, "SeasonTicket", 1, 1, 420.0, 1, "Adult", "Adult", "s1"),
        (2, 2, 500, "SeasonTicket", None, 1, 420.0, 2, "Volwassene ", "Adult", "s2"),
        (3, 3, 500, None, 2, 1, 420.0, 3, "jeugd", "Youth", "s3"),
        (4, 4, 500, "seasonticket", 1, 1, 420.0, 4, "Senioren", "Senior", "s4"),
        (5, 5, 500, "SeasonTicket", 9, 1, 420.0, 5, "VIP", "Adult", "s5"),
        (6, 6, 50, "Match", 1, 1, 25.0, 6, "INVITATION", "Invitation", "e6"),
        (7, 7, 999, "Match", 1, 1, 25.0, 7, None, None, "e7"),
    ]


TRANSFERS = [(2, 30, 2, 7, "2025-09-10 10:00:00"), (4, None, 4, 8, "2025-09-01 10:00:00"), (4, 40, 8, 9, "2025-09-30 10:00:00"), (6, None, 6, 5, "2025-09-20 10:00:00")]

SCANS = [
    (1, 20, "s1"),
    (2, 20, "s1"),
    (3, 30, "s2"),
    (4, 10, "s3"),
    (5, 40, "s4"),
    (6, 50, "s4"),
    (7, 50, "e6"),
    (8, 50, None),
    (9, 10, None),
    (10, 40, "zz"),
    (11, 10, "e7"),
    (12, 10, "s2"),
]


def _estate(spark, transfers=TRANSFERS, scans=SCANS) -> Estate:
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Estate(
        product_catalogue=df("product_catalogue", _catalogue()),
        ticket_payment=df("ticket_payment", [(i, 1, 10.0, "2025-08-01 10:00:00") for i in range(1, 8)]),
        ticket_line=df("ticket_line", _lines()),
        ticket_transfer=df("ticket_transfer", transfers),
        access_scan=df("access_scan", [(i, p, t, "2025-09-01 14:00:00", "N1") for i, p, t in scans]),
        cashless_transaction=df("cashless_transaction", [(1, 50, None, "V", "withdraw", 500, "2025-09-29 15:00:00")]),
        fan=df("fan", [(i, f"fan{i}@example.invalid") for i in range(1, 10)]),
    )


def _resolved(e: Estate):
    return resolution.resolve_scans(e.access_scan, e.ticket_line, e.ticket_transfer)


def _segments(e: Estate):
    clean = cleaning.clean_ticket_lines(e.ticket_line, e.product_catalogue)
    return layer_jobs.build_segments(e.product_catalogue, e.access_scan, clean, resolution.fan_fixture_attendance(_resolved(e)))


def test_audits(spark):
    e = _estate(spark)
    assert tuple(audit.audit_missing_identifier(e.access_scan).collect()[0]) == (12, 2, 16.67)
    assert tuple(audit.audit_null_status(e.ticket_line).collect()[0]) == (7, 1, 14.29)
    assert tuple(audit.audit_transfer_kinds(e.ticket_transfer).collect()[0]) == (2, 2, 4)


def test_clean_lines(spark):
    e = _estate(spark)
    got = {r["ticket_line_id"]: (r["product_type"], r["category"], r["status_label"]) for r in cleaning.clean_ticket_lines(e.ticket_line, e.product_catalogue).collect()}
    assert got == {
        1: ("SeasonTicket", "Adult", "live"),
        2: ("SeasonTicket", "Adult", "unclassified"),
        3: ("SeasonTicket", "Youth", "cancelled"),
        4: ("SeasonTicket", "Senior", "live"),
        5: ("SeasonTicket", "Unmapped", "other"),
        6: ("Match", "Invitation", "live"),
    }


def test_resolution_outcomes(spark):
    e = _estate(spark)
    got = {r["scan_id"]: (r["attendee_fan_id"], r["resolution"]) for r in _resolved(e).collect()}
    assert got == {
        1: (1, "resolved_purchaser"),
        2: (1, "resolved_purchaser"),
        3: (7, "resolved_seat_share"),
        4: (3, "resolved_purchaser"),
        5: (9, "resolved_seat_share"),
        6: (8, "resolved_transfer"),
        7: (5, "resolved_transfer"),
        8: (None, "unattributable_no_identifier"),
        9: (None, "unattributable_no_identifier"),
        10: (None, "unattributable_orphan_identifier"),
        11: (7, "resolved_purchaser"),
        12: (2, "resolved_purchaser"),
    }
    counts = dict(resolution.resolution_breakdown(_resolved(e)).collect())
    assert counts == {
        "resolved_purchaser": 5,
        "resolved_seat_share": 2,
        "resolved_transfer": 2,
        "unattributable_no_identifier": 2,
        "unattributable_orphan_identifier": 1,
    }
    assert resolution.fan_fixture_attendance(_resolved(e)).count() == 8


def test_duplicate_transfer_fans_out(spark):
    e = _estate(spark, transfers=TRANSFERS + [(6, None, 5, 9, "2025-09-21 10:00:00")])
    rows = _resolved(e).collect()
    assert len(rows) == 13
    assert sorted(r["attendee_fan_id"] for r in rows if r["scan_id"] == 7) == [5, 9]
    fanout = {r["scan_id"]: (r["scan_rows"], r["resolved_rows"]) for r in resolution.scan_fanout(e.access_scan, _resolved(e)).collect()}
    assert fanout == {7: (1, 2)}


def test_redelivered_scan_keeps_every_row(spark):
    e = _estate(spark, scans=SCANS + [(7, 50, "e6")])
    assert _resolved(e).count() == 13
    assert resolution.fan_fixture_attendance(_resolved(e)).count() == 8
    assert {tuple(r) for r in resolution.reentry_scans(e.access_scan).collect()} == {("s1", 20, 2)}


def test_hot_barcodes_split_without_changing_results(spark):
    e = _estate(spark, transfers=TRANSFERS + [(6, None, 5, 9, "2025-09-21 10:00:00")], scans=SCANS + [(13, 50, "e6"), (14, 40, "s4")])
    # A reissued ticket repeats barcode s4 on a second line, which makes s4 a hot barcode below.
    reissue = spark.createDataFrame([(8, 8, 500, "SeasonTicket", 1, 3, 420.0, 4, "Senior", "Senior", "s4")], e.ticket_line.schema)
    lines = e.ticket_line.unionByName(reissue)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))

    plain = rows(resolution.resolve_scans(e.access_scan, lines, e.ticket_transfer))
    split = rows(resolution.resolve_scans(e.access_scan, lines, e.ticket_transfer, hot_rows=1))
    assert plain == split
    assert len(split) == 19


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_change_results(spark, parts):
    e = _estate(spark)
    e2 = Estate(**{k: v.repartition(parts) for k, v in e.tables().items()})
    a = sorted(tuple(r) for r in _resolved(e).collect())
    b = sorted(tuple(r) for r in _resolved(e2).collect())
    assert a == b
