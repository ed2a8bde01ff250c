"""People queries on hand-made rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from matchday.operators import audit, people
from matchday.plans import layer
from matchday.schemas import SCHEMAS
from matchday.sources.estate import load_table
from tests.conftest import data_dir


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_duplicate_emails(spark):
    # Made-up addresses.
    emails = [(1, "A@x.invalid "), (2, "a@x.invalid"), (3, "\ta@x.invalid"), (4, None), (5, None), (6, ""), (7, " "), (8, "\u00c9@x.invalid"), (9, "\u00e9@x.invalid")]
    found = people.duplicate_fan_emails(spark.createDataFrame(emails, SCHEMAS["fan"]))
    assert _rows(found) == {(1, "a@x.invalid", 2), (2, "a@x.invalid", 2)}


def test_final_ticket_holders(spark):
    moves = [
        (1, None, 10, 11), (1, None, 10, 11), (1, None, 11, 12),  # a chain, one row repeated
        (2, None, 10, 11), (2, None, 11, 10),  # came back
        (3, None, 10, 11), (3, None, 10, 12),  # two recipients
        (4, None, None, 11), (4, 50, 11, 12),  # unknown sender; the seat share doesn't count
        (5, None, 10, None), (5, None, 10, 10), (None, None, 1, 2),
    ]
    found = people.final_ticket_holders(spark.createDataFrame([(*m, None) for m in moves], SCHEMAS["ticket_transfer"]))
    assert _rows(found) == {(1, 2, 12), (2, 2, None), (3, 2, None), (4, 1, 11)}


def test_spend_per_attendee(spark):
    rows = [
        (1, 50, "ORD-26-7-50", 100), (1, 50, "ORD-26-7-50", 100), (2, 50, " ord-26-7-1|x\ny", None),
        (3, 50, "ORD-26-8-50", 5), (4, None, "ORD-26-7-50", 6), (5, 50, None, 7), (6, 50, "ORD-26-99999999999999999999-1", 8), (7, 50, "ORD-26-7-50\n", 9),
    ]
    cashless = spark.createDataFrame([(i, p, ref, "V", "withdraw", cents, None) for i, p, ref, cents in rows], SCHEMAS["cashless_transaction"])
    attendance = spark.createDataFrame([(7, 50), (9, 50), (9, None)], "fan_id long, product_id long")
    assert _rows(people.cashless_spend_per_attendee(cashless, attendance)) == {
        (50, 7, "attendee", 2, 100), (50, 9, "attendee", 0, 0), (50, None, "not_attending", 1, 5), (None, None, "not_attending", 1, 6), (50, None, "unreferenced", 3, 24)
    }


def test_join_key_duplicates(spark):
    lines = spark.createDataFrame([(i, None, None, None, None, None, None, None, None, None, b) for i, b in ((1, "a"), (2, "a"), (3, "b"), (4, None), (5, None))], SCHEMAS["ticket_line"])
    moves = spark.createDataFrame([(1, None, 1, 2, None), (1, None, 2, 3, None), (2, 50, 1, 2, None), (2, 50, 1, 2, None), (3, 50, 1, 2, None)], SCHEMAS["ticket_transfer"])
    assert _rows(audit.audit_join_key_duplicates(lines, moves)) == {("ticket_identifier", 1, 2), ("seat_share", 1, 2), ("whole_transfer", 1, 2)}


def test_rebuild_stopped_after_the_estate_leaves_no_old_report(spark, scratch_dir, monkeypatch):
    source = str(data_dir() / "sf0.001")
    full = layer.full_estate_rebuild(spark, source, scratch_dir).count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(layer, "write_layer", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            layer.full_estate_rebuild(spark, source, scratch_dir)
    for table in ("report", *(f"layer/{t}" for t in layer.LAYER_TABLES)):
        assert spark.read.parquet(f"{scratch_dir}/{table}").isEmpty()
    assert load_table(spark, f"{scratch_dir}/estate", "fan", "").count() > 0
    assert layer.full_estate_rebuild(spark, source, scratch_dir).count() == full
