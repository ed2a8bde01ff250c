"""The defect audit in daily parts, which add up to the audit of any span of days.

A part holds counts, and sketches of the distinct labels, for one day. Days are those of the events
themselves: scans, payments, transfers and cashless rows by their own time, ticket lines by their
payment's. What has no readable time has a part of its own, with a NULL day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.datetimes import is_castable_datetime, with_clean_datetime
from matchday.functions.rates import pct
from matchday.functions.sqltext import DATETIME_RE2, clean_cte_sql, pct_sql
from matchday.operators.audit import SKETCH_BITS
from matchday.sources.estate import Estate

COUNTS = (
    "scans",
    "scans_without_identifier",
    "lines",
    "lines_without_status",
    "payments",
    "payments_uncastable",
    "cashless_rows",
    "cashless_without_reference",
    "whole_ticket_transfers",
    "single_fixture_seat_shares",
)
SKETCHES = ("label_sketch", "category_sketch")

#: Checks that are shares: the counts of all rows and of defective ones, and the report's names for them.
RATES = {
    "audit_missing_identifier": ("scans", "scans_without_identifier", "total_scans", "unattributable"),
    "audit_null_status": ("lines", "lines_without_status", "total_lines", "unclassified"),
    "audit_uncastable_dates": ("payments", "payments_uncastable", "total_transactions", "uncastable"),
    "audit_missing_order_ref": ("cashless_rows", "cashless_without_reference", "total_rows", "unattributable"),
}


def _day_of(df: DataFrame, time: str) -> DataFrame:
    return with_clean_datetime(df, time, "_at").withColumn("day", F.to_date("_at"))


def _rows_and(total: str, defects: str, defect: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias(total), F.count_if(defect).alias(defects)]


def daily_parts(estate: Estate) -> DataFrame:
    """One row per day with all counts and sketches (see :data:`COUNTS`, :data:`SKETCHES`).

    A ticket line belongs to the first day on which its transaction was paid.
    """
    paid = _day_of(estate.ticket_payment.select("transaction_id", "payment_date"), "payment_date")
    first_paid = paid.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.min("day").alias("day"))
    lines = estate.ticket_line.select("transaction_id", "status", "category_label", "category_canonical").join(first_paid, "transaction_id", "left")
    transfers = _day_of(estate.ticket_transfer.select("product_id", "transferred_at"), "transferred_at")
    whole = F.col("product_id").isNull()
    parts = [
        _day_of(estate.access_scan.select("ticket_identifier", "scanned_at"), "scanned_at").groupBy("day").agg(*_rows_and("scans", "scans_without_identifier", F.col("ticket_identifier").isNull())),
        lines.groupBy("day").agg(
            *_rows_and("lines", "lines_without_status", F.col("status").isNull()),
            F.hll_sketch_agg("category_label", SKETCH_BITS).alias("label_sketch"),
            F.hll_sketch_agg("category_canonical", SKETCH_BITS).alias("category_sketch"),
        ),
        paid.groupBy("day").agg(*_rows_and("payments", "payments_uncastable", ~is_castable_datetime("payment_date"))),
        _day_of(estate.cashless_transaction.select("order_reference", "occurred_at"), "occurred_at").groupBy("day").agg(*_rows_and("cashless_rows", "cashless_without_reference", F.col("order_reference").isNull())),
        transfers.groupBy("day").agg(F.count_if(whole).alias("whole_ticket_transfers"), F.count_if(~whole).alias("single_fixture_seat_shares")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], *[F.max(c).alias(c) for c in SKETCHES])


def store_parts(parts: DataFrame, path: str) -> None:
    """Write parts under ``path``. Days that ``parts`` has replace the stored ones; all others stay."""
    parts.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The stored parts. A filter on ``day`` reads those days' files only."""
    schema = [f"{c} long" for c in COUNTS] + [f"{c} binary" for c in SKETCHES] + ["day date"]
    return spark.read.schema(", ".join(schema)).parquet(path)


def merged_audit(parts: DataFrame) -> DataFrame:
    """The parts' audit in the long form of the whole report: ``check_name, dimension, metric, value``.

    Counts and shares equal those of an audit of all the rows behind the parts. Distinct labels and
    categories are estimates, with an error of about 1% once there are thousands.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    whole = parts.agg(*sums, *[F.hll_union_agg(c).alias(c) for c in SKETCHES])
    cells = []
    for check, (rows, defects, *names) in RATES.items():
        values = F.col(rows), F.col(defects), pct(F.col(defects), F.col(rows), 2)
        cells += [(check, name, value) for name, value in zip((*names, "pct"), values, strict=True)]
    cells += [("audit_label_cardinality", n, F.hll_sketch_estimate(c)) for n, c in zip(("labels_in_data", "actual_categories"), SKETCHES, strict=True)]
    kinds = COUNTS[-2:]
    cells += [("audit_transfer_kinds", n, v) for n, v in zip((*kinds, "total"), (*map(F.col, kinds), F.col(kinds[0]) + F.col(kinds[1])), strict=True)]
    rows = [F.struct(F.lit(k).alias("check_name"), F.lit(None).cast("string").alias("dimension"), F.lit(m).alias("metric"), v.cast("double").alias("value")) for k, m, v in cells]
    return whole.select(F.inline(F.array(*rows)))


def defect_trend(parts: DataFrame) -> DataFrame:
    """Each day's shares of defective rows, in percent; NULL where a day has no such rows."""
    return parts.select("day", *[pct(F.col(defects), F.col(rows), 2).alias(check.removeprefix("audit_")) for check, (rows, defects, *_) in RATES.items()])


def _timed_sql(prefix: str, table: str, time: str) -> str:
    return f"{prefix} AS (SELECT row_number() OVER () AS _rid, * FROM {table}), {clean_cte_sql(prefix, time, prefix)}"


def _share_sql(kind: str) -> str:
    return pct_sql(f"COUNT(*) FILTER (WHERE kind = '{kind}' AND bad)", f"COUNT(*) FILTER (WHERE kind = '{kind}')", 2)


#: Reference SQL (DuckDB, tables registered as views under their names): every row is dated, then counted.
DEFECT_TREND_SQL = f"""
WITH {_timed_sql("scan", "access_scan", "scanned_at")}, {_timed_sql("paid", "ticket_payment", "payment_date")},
{_timed_sql("cash", "cashless_transaction", "occurred_at")}, {_timed_sql("move", "ticket_transfer", "transferred_at")},
first_paid AS (SELECT transaction_id, CAST(MIN(ts) AS DATE) AS day FROM paid LEFT JOIN paid_best USING (_rid) GROUP BY 1),
event AS (
  SELECT CAST(ts AS DATE) AS day, 'scan' AS kind, ticket_identifier IS NULL AS bad FROM scan LEFT JOIN scan_best USING (_rid)
  UNION ALL SELECT day, 'line', status IS NULL FROM ticket_line LEFT JOIN first_paid USING (transaction_id)
  UNION ALL SELECT CAST(ts AS DATE), 'paid', NOT COALESCE(regexp_full_match(payment_date, '{DATETIME_RE2}') AND substr(payment_date, 1, 4) <> '0000', FALSE)
  FROM paid LEFT JOIN paid_best USING (_rid)
  UNION ALL SELECT CAST(ts AS DATE), 'cash', order_reference IS NULL FROM cash LEFT JOIN cash_best USING (_rid)
  UNION ALL SELECT CAST(ts AS DATE), 'move', FALSE FROM move LEFT JOIN move_best USING (_rid)
)
SELECT day, {_share_sql("scan")} AS missing_identifier, {_share_sql("line")} AS null_status,
  {_share_sql("paid")} AS uncastable_dates, {_share_sql("cash")} AS missing_order_ref
FROM event GROUP BY day
"""
