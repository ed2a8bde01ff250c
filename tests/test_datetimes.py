"""Datetime cleaning on hand-written vectors, in UTC and in a zone with a daylight-saving gap."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchday.functions.datetimes import (
    clean_datetime,
    cleaning_branch,
    encode_timestamp,
    is_castable_datetime,
    scrub_datetime,
    with_clean_datetime,
)
from matchday.operators import audit, cleaning

NBSP = "\u00a0"
T = dt.datetime

# (raw text, expected clean time, expected branch, fails a plain cast)
VECTORS = [
    ("2024-03-05 14:07:09", T(2024, 3, 5, 14, 7, 9), "space_form", False),
    (f"2024-03-05{NBSP}14:07:09", T(2024, 3, 5, 14, 7, 9), "space_form", True),
    ("2024-03-05T14:07:09Z", T(2024, 3, 5, 14, 7, 9), "iso_z", False),
    ("2024-03-05T14:07:09+02:00", T(2024, 3, 5, 14, 7, 9), "iso_offset", False),
    ("05/03/2024 14:07:09", T(2024, 3, 5, 14, 7, 9), "day_first", True),
    ("2024-03-05 14:07", T(2024, 3, 5, 14, 7, 0), "space_form", False),
    ("0000-00-00 00:00:00", None, "zero_date", True),
    ("2024-03-05T14:07", T(2024, 3, 5, 14, 7, 0), "no_seconds", False),
    ("2024-03-05T14:07:09", None, "unparsed", False),
    ("2024-03-05T14:07:09-05:00", None, "unparsed", False),
    ("2024-03-05 14:07:09+02:00", T(2024, 3, 5, 12, 7, 9), "space_form", False),
    ("2024-03-05 14:07:09.250", T(2024, 3, 5, 14, 7, 9), "space_form", False),
    ("2024-03-10 02:30:00", T(2024, 3, 10, 2, 30, 0), "space_form", False),
    ("2024-03-05", None, "unparsed", False),
    ("05/03/2024", T(2024, 3, 5, 0, 0, 0), "day_first", True),
    ("junk", None, "unparsed", True),
    ("  ", None, "unparsed", True),
    (None, None, "unparsed", True),
    # Edge cases beyond the export encodings.
    ("2024-03-05 23:30:00-04:00", T(2024, 3, 6, 3, 30, 0), "space_form", False),
    ("03/25/2024 14:07:09", None, "unparsed", True),
    ("31/31/2026", None, "unparsed", True),
    ("  2024-03-05 14:07:09  ", T(2024, 3, 5, 14, 7, 9), "space_form", True),
    ("2024-13-05 14:07:09", None, "unparsed", True),
    ("2024-03-05 24:00:00", None, "unparsed", True),
    ("\t2024-03-05 14:07:09", None, "unparsed", True),
    ("2024-03-05 14:07:09\n", None, "unparsed", True),
    ("2024-03-05 14:07:09\r\n", None, "unparsed", True),
    ("2024-03-05 14:07:09\u2028", None, "unparsed", True),
    ("2024-03-05 14:07:09 +02:00", T(2024, 3, 5, 12, 7, 9), "space_form", True),
    ("2024-03-05 +02:00", T(2024, 3, 4, 22, 0, 0), "space_form", True),
]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _frame(spark):
    rows = [(i, v[0]) for i, v in enumerate(VECTORS)]
    return spark.createDataFrame(rows, "transaction_id long, payment_date string").select(
        "transaction_id", F.lit(1).cast("long").alias("status"), F.lit(1.0).alias("price"), "payment_date"
    )


def test_cascade_vectors(spark, zone):
    df = with_clean_datetime(_frame(spark), "payment_date", "payment_at", branch_col="branch")
    got = {r["transaction_id"]: (r["payment_at"], r["branch"]) for r in df.collect()}
    for i, (raw, ts, branch, _) in enumerate(VECTORS):
        assert got[i] == (ts, branch), (raw, got[i])


def test_column_form_agrees(spark, zone):
    df = _frame(spark).select("transaction_id", clean_datetime("payment_date").alias("a"), cleaning_branch("payment_date").alias("b"))
    got = {r["transaction_id"]: (r["a"], r["b"]) for r in df.collect()}
    for i, (raw, ts, branch, _) in enumerate(VECTORS):
        assert got[i] == (ts, branch), raw


def test_plain_cast_rejects(spark):
    got = {r[0]: r[1] for r in _frame(spark).select("transaction_id", is_castable_datetime("payment_date")).collect()}
    for i, (raw, _, _, fails) in enumerate(VECTORS):
        assert got[i] is (not fails), raw


def test_coverage_and_audit_on_vectors(spark):
    head = _frame(spark).filter(F.col("transaction_id") < 18)
    cov = cleaning.timestamp_parse_coverage(cleaning.clean_transactions(head)).collect()[0]
    assert tuple(cov) == (18, 11, 1, 6)
    a4 = audit.audit_uncastable_dates(head).collect()[0]
    assert tuple(a4) == (18, 7, 38.89)


def test_scrub_keeps_inner_text(spark):
    rows = [("a", f"{NBSP}x  y{NBSP}"), ("b", " 0000-00-00 00:00:00"), ("c", "0000-00-00x"), ("d", "\tx ")]
    df = spark.createDataFrame(rows, "k string, raw string").select("k", scrub_datetime("raw").alias("d"))
    got = dict(df.collect())
    assert got == {"a": "x  y", "b": "0000-00-00 00:00:00", "c": None, "d": "\tx"}


def test_encodings_round_trip(spark, zone):
    ts = T(2024, 3, 10, 2, 30, 5)
    df = spark.createDataFrame([(m, ts) for m in range(7)], "mode int, t timestamp_ntz")
    enc = df.select("mode", "t", encode_timestamp("t", F.col("mode")).alias("e"))
    back = {r["mode"]: (r["e"], r["b"]) for r in with_clean_datetime(enc, "e", "b").collect()}
    assert back[0] == ("2024-03-10 02:30:05", ts)
    assert back[1] == (f"2024-03-10{NBSP}02:30:05", ts)
    assert back[2] == ("2024-03-10T02:30:05Z", ts)
    assert back[3] == ("2024-03-10T02:30:05+02:00", ts)
    assert back[4] == ("10/03/2024 02:30:05", ts)
    assert back[5] == ("2024-03-10 02:30", T(2024, 3, 10, 2, 30, 0))
    assert back[6] == ("0000-00-00 00:00:00", None)
