"""Ticket sales: payments against tickets, and how early matches sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.datetimes import with_clean_datetime
from matchday.functions.sqltext import clean_cte_sql
from matchday.operators.cleaning import clean_transactions


def _known(price: str) -> Column:
    """A price, NULL if it is not a finite number."""
    return F.when(F.abs(price) < float("inf"), F.col(price))


def payment_reconciliation(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every payment against the tickets sold under it: ``transaction_id, tickets, ticket_total, paid, outcome``.

    Amounts agree if they are less than half a cent apart. Tickets without a transaction share one
    row; they are added up before the join, so they don't gather in one task.
    """
    sold = lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_tickets"), F.sum(_known("price")).alias("_total"), F.count_if(_known("price").isNull()).alias("_unknown")
    )
    both = payments.select("transaction_id", _known("price").alias("paid"), F.lit(True).alias("_payment")).join(sold, "transaction_id", "full")
    tickets, total = F.coalesce("_tickets", F.lit(0)).alias("tickets"), F.coalesce("_total", F.lit(0.0))
    outcome = (
        F.when(F.col("_payment").isNull(), "no_payment")
        .when(F.col("_tickets").isNull(), "no_tickets")
        .when(F.col("paid").isNull() | (F.col("_unknown") > 0), "unknown_price")
        .when(F.abs(total - F.col("paid")) < 0.005, "agrees")
        .otherwise("differs")
    )
    return both.select("transaction_id", tickets, total.alias("ticket_total"), "paid", outcome.alias("outcome"))


def match_sales_curve(lines: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Tickets by match and days before it: ``product_id, days_before, tickets, sold_so_far``.

    Tickets whose day of sale is unknown have a row of their own per match, without ``sold_so_far``.
    """
    matches = products.filter(F.col("product_type") == "Match").select("product_id", "product_date")
    matches = with_clean_datetime(matches, "product_date", "_match").select("product_id", F.to_date("_match").alias("_match"))
    # One row per match and basket first: tickets without a transaction don't gather in one task.
    baskets = lines.join(F.broadcast(matches.select("product_id")), "product_id", "left_semi").groupBy("product_id", "transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    sold = baskets.join(clean_transactions(payments).select("transaction_id", F.to_date("payment_at").alias("_sold")), "transaction_id", "left")
    days = sold.join(F.broadcast(matches), "product_id").groupBy("product_id", F.date_diff("_match", "_sold").alias("days_before")).agg(F.sum("_n").alias("tickets"))
    so_far = F.sum("tickets").over(Window.partitionBy("product_id").orderBy(F.desc_nulls_last("days_before")))
    return days.select("product_id", "days_before", "tickets", F.when(F.col("days_before").isNotNull(), so_far).alias("sold_so_far"))


# Reference SQL (DuckDB, tables registered as views under their names).

PAYMENT_RECONCILIATION_SQL = """
WITH l AS (
  SELECT transaction_id, COUNT(*) AS tickets, COALESCE(SUM(price) FILTER (WHERE isfinite(price)), 0) AS total, bool_or(price IS NULL OR NOT isfinite(price)) AS unknown
  FROM ticket_line GROUP BY 1
)
SELECT COALESCE(p.transaction_id, l.transaction_id) AS transaction_id, COALESCE(tickets, 0) AS tickets, COALESCE(total, 0) AS ticket_total,
  CASE WHEN isfinite(p.price) THEN p.price END AS paid,
  CASE WHEN p.transaction_id IS NULL THEN 'no_payment' WHEN l.tickets IS NULL THEN 'no_tickets'
       WHEN unknown OR p.price IS NULL OR NOT isfinite(p.price) THEN 'unknown_price'
       WHEN abs(total - p.price) < 0.005 THEN 'agrees' ELSE 'differs' END AS outcome
FROM ticket_payment p FULL JOIN l ON p.transaction_id = l.transaction_id
"""

MATCH_SALES_CURVE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS _rid, * FROM ticket_payment), {clean_cte_sql("p", "payment_date", "a")},
m AS (SELECT row_number() OVER () AS _rid, * FROM product_catalogue WHERE product_type = 'Match'), {clean_cte_sql("m", "product_date", "b")},
t AS (
  SELECT l.product_id, CAST(date_diff('day', CAST(a_best.ts AS DATE), CAST(b_best.ts AS DATE)) AS INT) AS days_before
  FROM ticket_line l JOIN m USING (product_id) LEFT JOIN b_best ON b_best._rid = m._rid
  LEFT JOIN p ON p.transaction_id = l.transaction_id LEFT JOIN a_best ON a_best._rid = p._rid
)
SELECT product_id, days_before, COUNT(*) AS tickets,
  CASE WHEN days_before IS NOT NULL THEN (SELECT COUNT(*) FROM t o WHERE o.product_id = t.product_id AND o.days_before >= t.days_before) END AS sold_so_far
FROM t GROUP BY 1, 2
"""
