"""Cleaning of free-text datetimes, multilingual labels and status codes.

Every cleaning operator keeps every input row: values that cannot be cleaned become NULL or
``Unmapped``; the only rows ever removed are ticket lines whose product is not in the
catalogue, and those are listed by :func:`lines_unknown_product`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.datetimes import ZERO_DATE_PREFIX, scrub_datetime, with_clean_datetime
from matchday.functions.labels import UNMAPPED, canonical_category, status_label
from matchday.functions.sqltext import category_sql, clean_cte_sql, scrub_sql, status_label_sql


def scrub_datetimes(payments: DataFrame, col: str = "payment_date", key: str = "transaction_id") -> DataFrame:
    """``key``, ``raw_date`` (as read) and ``d``, the scrubbed text (NULL for blanks and zero-dates)."""
    return payments.select(key, F.col(col).alias("raw_date"), scrub_datetime(col).alias("d"))


def clean_transactions(payments: DataFrame) -> DataFrame:
    """Payments with ``payment_at``, the zone-less clean payment time; every row is kept."""
    clean = with_clean_datetime(payments.select("transaction_id", "status", "price", "payment_date"), "payment_date", "payment_at")
    return clean.select("transaction_id", "status", "price", F.col("payment_date").alias("raw_date"), "payment_at")


def timestamp_parse_coverage(clean: DataFrame) -> DataFrame:
    """Reconcile cleaning: ``total = parsed + zero_dates + unparsed``; all 0 on empty input."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("payment_at").isNotNull()).alias("parsed"),
        F.count_if(F.col("raw_date").startswith(ZERO_DATE_PREFIX)).alias("zero_dates"),
    )
    return agg.select(
        "total", "parsed", "zero_dates", (F.col("total") - F.col("parsed") - F.col("zero_dates")).alias("unparsed")
    )


def datetime_branch_profile(payments: DataFrame, col: str = "payment_date") -> DataFrame:
    """Rows per cleaning outcome: the branch that parsed, ``zero_date`` or ``unparsed``."""
    labelled = with_clean_datetime(payments.select(col), col, "_clean", branch_col="branch")
    return labelled.groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))


def clean_scan_times(scans: DataFrame) -> DataFrame:
    """Turnstile scans with ``scanned_at_clean``; repeated rows kept."""
    clean = with_clean_datetime(scans.select("scan_id", "product_id", "gate", "scanned_at"), "scanned_at", "scanned_at_clean")
    return clean.select("scan_id", "product_id", "gate", F.col("scanned_at").alias("raw_scanned_at"), "scanned_at_clean")


def clean_transfer_times(transfers: DataFrame) -> DataFrame:
    """Transfers with ``transferred_at_clean``; repeated rows kept."""
    cols = ["ticket_line_id", "product_id", "from_fan_id", "to_fan_id"]
    clean = with_clean_datetime(transfers.select(*cols, "transferred_at"), "transferred_at", "transferred_at_clean")
    return clean.select(*cols, F.col("transferred_at").alias("raw_transferred_at"), "transferred_at_clean")


def clean_cashless_times(cashless: DataFrame) -> DataFrame:
    """Cashless rows with ``occurred_at_clean``; repeated rows kept."""
    cols = ["cashless_id", "product_id", "order_reference"]
    clean = with_clean_datetime(cashless.select(*cols, "occurred_at"), "occurred_at", "occurred_at_clean")
    return clean.select(*cols, F.col("occurred_at").alias("raw_occurred_at"), "occurred_at_clean")


def canonicalise_labels(
    lines: DataFrame,
    col: str = "category_label",
    mapping: dict | None = None,
    default: str = UNMAPPED,
    key: str = "ticket_line_id",
) -> DataFrame:
    """``key``, the raw label and its ``category`` (``default`` when no synonym matches)."""
    return lines.select(key, col, canonical_category(col, mapping, default).alias("category"))


def label_status(lines: DataFrame, col: str = "status", key: str = "ticket_line_id") -> DataFrame:
    """``key``, the status code and ``status_label``, in which NULL is its own state."""
    return lines.select(key, col, status_label(col).alias("status_label"))


def clean_ticket_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Ticket lines with type and name from the catalogue, canonical category and status label.

    An inner join on ``product_id`` drops lines of unknown or NULL products; status does not
    filter. The catalogue is a small dimension, so Spark broadcasts it by its size estimate.
    """
    catalogue = products.select("product_id", "product_type", "product_name")
    return lines.join(catalogue, "product_id", "inner").select(
        "ticket_line_id",
        "transaction_id",
        "product_id",
        catalogue["product_type"],
        "product_name",
        "purchaser_fan_id",
        "ticket_identifier",
        "price",
        canonical_category("category_label").alias("category"),
        status_label("status").alias("status_label"),
    )


def lines_unknown_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines the cleaned layer drops: product NULL or absent from the catalogue."""
    return lines.join(products.select("product_id"), "product_id", "left_anti").select(
        "ticket_line_id", "product_id", "ticket_identifier"
    )


def line_type_disagreement(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose typed product type is NULL or differs (case-sensitively) from the catalogue's."""
    catalogue = products.select("product_id", F.col("product_type").alias("catalogue_type"))
    joined = lines.select("product_id", F.col("product_type").alias("line_type")).join(catalogue, "product_id", "inner")
    return (
        joined.filter(F.col("line_type").isNull() | (F.col("line_type") != F.col("catalogue_type")))
        .groupBy("catalogue_type", "line_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def ticket_volume_by_product_type(clean_lines: DataFrame) -> DataFrame:
    """Clean lines per catalogue product type, and how many of them are live."""
    return clean_lines.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status_label") == "live").alias("live_lines")
    )


def label_variant_inventory(lines: DataFrame, col: str = "category_label") -> DataFrame:
    """Every raw spelling (compared exactly, NULL one row) with its volume and its category.

    The category is a function of the label alone, so it is mapped after grouping: once per
    distinct spelling instead of once per line.
    """
    return (
        lines.groupBy(col)
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(col, "lines", canonical_category(col).alias("category"))
    )


def category_breakdown(lines: DataFrame, col: str = "category_label") -> DataFrame:
    """Lines per category and the number of distinct raw spellings that fed it."""
    return (
        label_variant_inventory(lines, col)
        .groupBy("category")
        .agg(F.sum("lines").cast("long").alias("lines"), F.count(col).alias("raw_labels"))
    )


def category_mapping_accuracy(lines: DataFrame, col: str = "category_label") -> DataFrame:
    """Lines per (recorded true category, mapped category): agreement is a hit, the rest misses."""
    per_label = lines.groupBy("category_canonical", col).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_label.select("category_canonical", canonical_category(col).alias("category"), "_n")
        .groupBy("category_canonical", "category")
        .agg(F.sum("_n").cast("long").alias("lines"))
    )


def status_label_breakdown(lines: DataFrame) -> DataFrame:
    """Lines per status label; unclassified lines are reported, not filtered away."""
    return lines.groupBy(status_label("status").alias("status_label")).agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB, tables registered as views under their names) stating what the cleaning
# queries return; tests compare the operators with it.

SCRUBBED_PAYMENT_DATES_SQL = f"""
SELECT transaction_id, payment_date AS raw_date, {scrub_sql("payment_date")} AS d FROM ticket_payment
"""

_PAYMENTS = "pay AS (SELECT row_number() OVER () AS _rid, * FROM ticket_payment)"

CLEAN_PAYMENTS_SQL = f"""
WITH {_PAYMENTS}, {clean_cte_sql("pay", "payment_date")}
SELECT p.transaction_id, p.status, p.price, p.payment_date AS raw_date, c_best.ts AS payment_at
FROM pay p LEFT JOIN c_best USING (_rid)
"""

PAYMENT_PARSE_COVERAGE_SQL = f"""
WITH {_PAYMENTS}, {clean_cte_sql("pay", "payment_date")},
x AS (SELECT p.payment_date, c_best.ts FROM pay p LEFT JOIN c_best USING (_rid))
SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(COUNT(ts) AS BIGINT) AS parsed,
       CAST(COUNT(*) FILTER (WHERE starts_with(payment_date, '0000-00-00')) AS BIGINT) AS zero_dates,
       CAST(COUNT(*) - COUNT(ts) - COUNT(*) FILTER (WHERE starts_with(payment_date, '0000-00-00')) AS BIGINT) AS unparsed
FROM x
"""

PAYMENT_BRANCH_PROFILE_SQL = f"""
WITH {_PAYMENTS}, {clean_cte_sql("pay", "payment_date")},
x AS (
  SELECT CASE c_best.b WHEN 1 THEN 'space_form' WHEN 2 THEN 'iso_z' WHEN 3 THEN 'iso_offset' WHEN 4 THEN 'day_first'
              WHEN 5 THEN 'no_seconds' ELSE CASE WHEN starts_with(p.payment_date, '0000-00-00') THEN 'zero_date' ELSE 'unparsed' END END AS branch
  FROM pay p LEFT JOIN c_best USING (_rid)
)
SELECT branch, CAST(COUNT(*) AS BIGINT) AS rows FROM x GROUP BY branch
"""

CLEAN_SCAN_TIMES_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS _rid, * FROM access_scan), {clean_cte_sql("src", "scanned_at")}
SELECT s.scan_id, s.product_id, s.gate, s.scanned_at AS raw_scanned_at, c_best.ts AS scanned_at_clean
FROM src s LEFT JOIN c_best USING (_rid)
"""

CLEAN_TRANSFER_TIMES_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS _rid, * FROM ticket_transfer), {clean_cte_sql("src", "transferred_at")}
SELECT s.ticket_line_id, s.product_id, s.from_fan_id, s.to_fan_id, s.transferred_at AS raw_transferred_at,
       c_best.ts AS transferred_at_clean
FROM src s LEFT JOIN c_best USING (_rid)
"""

CLEAN_CASHLESS_TIMES_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS _rid, * FROM cashless_transaction), {clean_cte_sql("src", "occurred_at")}
SELECT s.cashless_id, s.product_id, s.order_reference, s.occurred_at AS raw_occurred_at, c_best.ts AS occurred_at_clean
FROM src s LEFT JOIN c_best USING (_rid)
"""

CANONICAL_LABELS_SQL = f"""
SELECT ticket_line_id, category_label, {category_sql("category_label")} AS category FROM ticket_line
"""

STATUS_LABELS_SQL = f"""
SELECT ticket_line_id, status, {status_label_sql("status")} AS status_label FROM ticket_line
"""

CLEAN_TICKET_LINES_SQL = f"""
SELECT l.ticket_line_id, l.transaction_id, l.product_id, p.product_type, p.product_name, l.purchaser_fan_id,
       l.ticket_identifier, l.price, {category_sql("l.category_label")} AS category, {status_label_sql("l.status")} AS status_label
FROM ticket_line l JOIN product_catalogue p ON p.product_id = l.product_id
"""

CATEGORY_BREAKDOWN_SQL = f"""
SELECT category, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT category_label) AS BIGINT) AS raw_labels
FROM ({CANONICAL_LABELS_SQL}) GROUP BY category
"""

CATEGORY_MAPPING_ACCURACY_SQL = f"""
SELECT category_canonical, {category_sql("category_label")} AS category, CAST(COUNT(*) AS BIGINT) AS lines
FROM ticket_line GROUP BY 1, 2
"""

LABEL_VARIANT_INVENTORY_SQL = f"""
SELECT category_label, CAST(COUNT(*) AS BIGINT) AS lines, {category_sql("category_label")} AS category
FROM ticket_line GROUP BY category_label
"""

STATUS_LABEL_BREAKDOWN_SQL = f"""
SELECT {status_label_sql("status")} AS status_label, CAST(COUNT(*) AS BIGINT) AS lines FROM ticket_line GROUP BY 1
"""

LINES_UNKNOWN_PRODUCT_SQL = """
SELECT ticket_line_id, product_id, ticket_identifier FROM ticket_line l
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_catalogue p WHERE p.product_id = l.product_id)
"""

LINE_TYPE_DISAGREEMENT_SQL = """
SELECT p.product_type AS catalogue_type, l.product_type AS line_type, CAST(COUNT(*) AS BIGINT) AS lines
FROM ticket_line l JOIN product_catalogue p ON p.product_id = l.product_id
WHERE l.product_type IS NULL OR l.product_type <> p.product_type
GROUP BY 1, 2
"""

TICKET_VOLUME_BY_PRODUCT_TYPE_SQL = f"""
SELECT product_type, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(*) FILTER (WHERE status_label = 'live') AS BIGINT) AS live_lines
FROM ({CLEAN_TICKET_LINES_SQL}) GROUP BY product_type
"""
