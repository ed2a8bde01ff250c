"""Defect audit of the raw tables, before anything is cleaned or resolved.

Each audit is one aggregation over one raw table. The share-of-rows audits share a single
core, :func:`defect_rate`. All of them keep repeated rows: they describe the tables as
delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.datetimes import is_castable_datetime
from matchday.functions.rates import pct
from matchday.functions.sqltext import DATETIME_RE2, pct_sql
from matchday.schemas import KEYS, REQUIRED
from matchday.sources.estate import Estate

#: Size of distinct-count sketches: 2**14 registers, an error of about 0.8%.
SKETCH_BITS = 14


def _flag_sum(cond: Column) -> Column:
    # SUM over a 0/1 flag: NULL on an empty input, unlike count_if.
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def defect_rate(df: DataFrame, defect: Column, total_name: str, defect_name: str, pct_name: str = "pct") -> DataFrame:
    """One row: the row count, the rows where ``defect`` holds, and their share in percent (2 dp)."""
    agg = df.agg(F.count(F.lit(1)).alias(total_name), _flag_sum(defect).alias(defect_name))
    return agg.select(total_name, defect_name, pct(F.col(defect_name), F.col(total_name), 2).alias(pct_name))


def defect_rate_by(df: DataFrame, key: str, defect: Column, total_name: str, defect_name: str) -> DataFrame:
    """:func:`defect_rate` per value of ``key`` (NULL is its own group); partial counts map-side."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(total_name), _flag_sum(defect).alias(defect_name))
    return agg.select(key, total_name, defect_name, pct(F.col(defect_name), F.col(total_name), 2).alias("pct"))


def audit_missing_identifier(scans: DataFrame) -> DataFrame:
    """Share of turnstile scans with a NULL ticket identifier (an empty string is not NULL)."""
    return defect_rate(scans, F.col("ticket_identifier").isNull(), "total_scans", "unattributable")


def audit_missing_identifier_by_fixture(scans: DataFrame) -> DataFrame:
    """Missing identifiers per fixture (``product_id``, NULL its own row)."""
    return defect_rate_by(scans, "product_id", F.col("ticket_identifier").isNull(), "total_scans", "unattributable")


def gate_key(gate: Column | str) -> Column:
    """A turnstile gate as one key: outer spaces removed and ASCII letters upper-cased."""
    gate = F.col(gate) if isinstance(gate, str) else gate
    return F.translate(F.trim(gate, F.lit(" ")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def audit_missing_identifier_by_gate(scans: DataFrame) -> DataFrame:
    """Missing identifiers per turnstile gate: where barcodes fail to be captured.

    Gates arrive padded or in lower case, so they are grouped on :func:`gate_key`; scans with no
    gate form their own row. An identifier lost at capture can never be recovered downstream, so
    this points at the readers to fix.
    """
    keyed = scans.select(gate_key("gate").alias("gate"), "ticket_identifier")
    return defect_rate_by(keyed, "gate", F.col("ticket_identifier").isNull(), "total_scans", "unattributable")


def audit_null_status(lines: DataFrame) -> DataFrame:
    """Share of ticket lines whose status is NULL, which a filter on status 1 hides."""
    return defect_rate(lines, F.col("status").isNull(), "total_lines", "unclassified")


def audit_label_cardinality(lines: DataFrame) -> DataFrame:
    """Distinct raw labels against distinct true categories, compared exactly."""
    return lines.agg(
        F.count_distinct("category_label").alias("labels_in_data"),
        F.count_distinct("category_canonical").alias("actual_categories"),
    )


def label_cardinality_approx(lines: DataFrame) -> DataFrame:
    """HyperLogLog estimates (within about 1%) of :func:`audit_label_cardinality`, for very large ticket tables."""
    return lines.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("category_label", SKETCH_BITS)).cast("double").alias("labels_in_data"),
        F.hll_sketch_estimate(F.hll_sketch_agg("category_canonical", SKETCH_BITS)).cast("double").alias("actual_categories"),
    )


def audit_uncastable_dates(payments: DataFrame) -> DataFrame:
    """Share of payment dates that a plain date cast rejects (NULL and blanks included)."""
    return defect_rate(payments, ~is_castable_datetime("payment_date"), "total_transactions", "uncastable")


def audit_missing_order_ref(cashless: DataFrame) -> DataFrame:
    """Share of cashless rows with no order reference back to a fan."""
    return defect_rate(cashless, F.col("order_reference").isNull(), "total_rows", "unattributable")


def audit_missing_order_ref_by_fixture(cashless: DataFrame) -> DataFrame:
    """Missing order references per fixture (``product_id``, NULL its own row)."""
    return defect_rate_by(cashless, "product_id", F.col("order_reference").isNull(), "total_rows", "unattributable")


def audit_catalogue_mix(products: DataFrame) -> DataFrame:
    """Catalogue products per product type, largest first."""
    return (
        products.groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.desc("products"), F.asc("product_type"))
    )


def audit_transfer_kinds(transfers: DataFrame) -> DataFrame:
    """Whole-ticket transfers (NULL product) against single-fixture seat shares."""
    return transfers.agg(
        _flag_sum(F.col("product_id").isNull()).alias("whole_ticket_transfers"),
        _flag_sum(F.col("product_id").isNotNull()).alias("single_fixture_seat_shares"),
        F.count(F.lit(1)).alias("total"),
    )


def cashless_spend_by_fixture(cashless: DataFrame) -> DataFrame:
    """Cashless value per fixture, and the part of it with no order reference back to a fan."""
    return cashless.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value_cents").cast("long").alias("total_cents"),
        F.coalesce(F.sum(F.when(F.col("order_reference").isNull(), F.col("value_cents"))), F.lit(0))
        .cast("long")
        .alias("unattributed_cents"),
    )


def table_row_counts(estate: Estate) -> DataFrame:
    """Load volumes: ticket lines, scans and cashless rows (repeats included) and Match fixtures."""
    parts = [
        estate.ticket_line.agg(F.lit("ticket_lines").alias("name"), F.count(F.lit(1)).alias("n")),
        estate.access_scan.agg(F.lit("scans").alias("name"), F.count(F.lit(1)).alias("n")),
        estate.cashless_transaction.agg(F.lit("cashless").alias("name"), F.count(F.lit(1)).alias("n")),
        estate.product_catalogue.agg(
            F.lit("fixtures").alias("name"), F.count_if(F.col("product_type") == "Match").alias("n")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(df: DataFrame, table_name: str, key: str, not_null: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``table_name, rule, column_name, violations`` for one table's declared constraints.

    ``duplicate_key`` counts distinct non-NULL ``key`` values held by two or more rows (repeated
    rows count); ``not_null`` counts rows where the key or a column of ``not_null`` is NULL. One
    aggregation by key, with partial counts before the shuffle.
    """
    req = [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"_null_{c}") for c in not_null]
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *req)
    prof = groups.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_dup"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("_key_nulls"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in not_null],
    )
    checks = [
        F.struct(F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"), F.col("_dup").cast("long").alias("violations")),
        F.struct(F.lit("not_null").alias("rule"), F.lit(key).alias("column_name"), F.col("_key_nulls").cast("long").alias("violations")),
    ] + [
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"), F.col(f"_null_{c}").cast("long").alias("violations"))
        for c in not_null
    ]
    return prof.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*checks)).alias("c")).select("table_name", "c.*")


def constraint_violations(estate: Estate) -> DataFrame:
    """Declared keys and required columns that Parquet does not enforce.

    One row per table, rule and column: ``duplicate_key`` counts distinct non-NULL key values
    held by two or more rows, ``not_null`` counts rows with a NULL key or required column.
    Transfers have no key and give no rows.
    """
    parts = [
        key_violations(df, name, KEYS[name], REQUIRED.get(name, ())) for name, df in estate.tables().items() if KEYS.get(name) is not None
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_join_key_duplicates(lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Join-key values held by more than one row, which make scan resolution fan out.

    ``ticket_identifier``: non-NULL identifiers on two or more ticket lines; ``seat_share``:
    ``(ticket_line_id, product_id)`` pairs of two or more share rows; ``whole_transfer``: tickets
    with two or more whole-ticket transfer rows. Exact repeated rows count.
    """

    def dup(df: DataFrame, keys: list[str], label: str) -> DataFrame:
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        return counted.agg(
            F.lit(label).alias("join_key"),
            F.count(F.lit(1)).alias("duplicated_values"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_involved"),
        )

    ident = dup(lines.filter(F.col("ticket_identifier").isNotNull()), ["ticket_identifier"], "ticket_identifier")
    shares = dup(
        transfers.filter(F.col("ticket_line_id").isNotNull() & F.col("product_id").isNotNull()),
        ["ticket_line_id", "product_id"],
        "seat_share",
    )
    wholes = dup(
        transfers.filter(F.col("ticket_line_id").isNotNull() & F.col("product_id").isNull()),
        ["ticket_line_id"],
        "whole_transfer",
    )
    return ident.unionByName(shares).unionByName(wholes)


def _long_rows(check: str, df: DataFrame, metrics: list[str]) -> DataFrame:
    return _long_rows_of(df, [(check, m) for m in metrics])


def _long_rows_of(df: DataFrame, cells: list[tuple[str, str]]) -> DataFrame:
    """One row per (check, column) of a one-row ``df``: ``check_name, dimension, metric, value``."""
    structs = [
        F.struct(F.lit(check).alias("check_name"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for check, m in cells
    ]
    return df.select(F.explode(F.array(*structs)).alias("c")).select(
        "c.check_name", F.lit(None).cast("string").alias("dimension"), "c.metric", "c.value"
    )


def _ticket_line_audits(lines: DataFrame) -> DataFrame:
    """The NULL-status share and the label cardinality of ticket lines from one scan."""
    agg = lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        _flag_sum(F.col("status").isNull()).alias("unclassified"),
        F.count_distinct("category_label").alias("labels_in_data"),
        F.count_distinct("category_canonical").alias("actual_categories"),
    )
    return agg.select("*", pct(F.col("unclassified"), F.col("total_lines"), 2).alias("pct"))


def audit_report(estate: Estate) -> DataFrame:
    """The seven audits as one long table: ``check_name, dimension, metric, value``.

    Each audit column becomes a row with its value as DOUBLE; the catalogue mix gives one row
    per product type, with the type as ``dimension``. The two ticket-line audits share one scan
    and one aggregation of the ticket lines.
    """
    lines = _ticket_line_audits(estate.ticket_line)
    parts = [
        _long_rows("audit_missing_identifier", audit_missing_identifier(estate.access_scan), ["total_scans", "unattributable", "pct"]),
        _long_rows_of(
            lines,
            [("audit_null_status", m) for m in ("total_lines", "unclassified", "pct")]
            + [("audit_label_cardinality", m) for m in ("labels_in_data", "actual_categories")],
        ),
        _long_rows(
            "audit_uncastable_dates", audit_uncastable_dates(estate.ticket_payment), ["total_transactions", "uncastable", "pct"]
        ),
        _long_rows("audit_missing_order_ref", audit_missing_order_ref(estate.cashless_transaction), ["total_rows", "unattributable", "pct"]),
        estate.product_catalogue.groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("products"))
        .select(
            F.lit("audit_catalogue_mix").alias("check_name"),
            F.col("product_type").alias("dimension"),
            F.lit("products").alias("metric"),
            F.col("products").cast("double").alias("value"),
        ),
        _long_rows(
            "audit_transfer_kinds",
            audit_transfer_kinds(estate.ticket_transfer),
            ["whole_ticket_transfers", "single_fixture_seat_shares", "total"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables registered as views under their names) stating what the audits
# return; tests compare the operators with it.

MISSING_IDENTIFIER_SHARE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_scans,
       CAST(SUM(CASE WHEN ticket_identifier IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unattributable,
       {pct_sql("SUM(CASE WHEN ticket_identifier IS NULL THEN 1 ELSE 0 END)", "COUNT(*)", 2)} AS pct
FROM access_scan
"""

MISSING_IDENTIFIER_SHARE_BY_FIXTURE_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS total_scans,
       CAST(SUM(CASE WHEN ticket_identifier IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unattributable,
       {pct_sql("SUM(CASE WHEN ticket_identifier IS NULL THEN 1 ELSE 0 END)", "COUNT(*)", 2)} AS pct
FROM access_scan GROUP BY product_id
"""

MISSING_IDENTIFIER_SHARE_BY_GATE_SQL = f"""
WITH g AS (
  SELECT translate(trim(gate, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS gate, ticket_identifier FROM access_scan
)
SELECT gate, CAST(COUNT(*) AS BIGINT) AS total_scans,
       CAST(SUM(CASE WHEN ticket_identifier IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unattributable,
       {pct_sql("SUM(CASE WHEN ticket_identifier IS NULL THEN 1 ELSE 0 END)", "COUNT(*)", 2)} AS pct
FROM g GROUP BY gate
"""

NULL_STATUS_SHARE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_lines,
       CAST(SUM(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unclassified,
       {pct_sql("SUM(CASE WHEN status IS NULL THEN 1 ELSE 0 END)", "COUNT(*)", 2)} AS pct
FROM ticket_line
"""

LABEL_CARDINALITY_SQL = """
SELECT CAST(COUNT(DISTINCT category_label) AS BIGINT) AS labels_in_data,
       CAST(COUNT(DISTINCT category_canonical) AS BIGINT) AS actual_categories
FROM ticket_line
"""

UNCASTABLE_DATE_SHARE_SQL = f"""
WITH f AS (
  SELECT CASE WHEN payment_date IS NOT NULL AND regexp_full_match(payment_date, '{DATETIME_RE2}')
              AND substr(payment_date, 1, 4) <> '0000' THEN 0 ELSE 1 END AS bad
  FROM ticket_payment
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_transactions, CAST(SUM(bad) AS BIGINT) AS uncastable,
       {pct_sql("SUM(bad)", "COUNT(*)", 2)} AS pct
FROM f
"""

MISSING_ORDER_REF_SHARE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(SUM(CASE WHEN order_reference IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unattributable,
       {pct_sql("SUM(CASE WHEN order_reference IS NULL THEN 1 ELSE 0 END)", "COUNT(*)", 2)} AS pct
FROM cashless_transaction
"""

MISSING_ORDER_REF_SHARE_BY_FIXTURE_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(SUM(CASE WHEN order_reference IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unattributable,
       {pct_sql("SUM(CASE WHEN order_reference IS NULL THEN 1 ELSE 0 END)", "COUNT(*)", 2)} AS pct
FROM cashless_transaction GROUP BY product_id
"""

CATALOGUE_MIX_SQL = """
SELECT product_type, CAST(COUNT(*) AS BIGINT) AS products FROM product_catalogue GROUP BY product_type ORDER BY products DESC
"""

TRANSFER_KINDS_SQL = """
SELECT CAST(SUM(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS whole_ticket_transfers,
       CAST(SUM(CASE WHEN product_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS single_fixture_seat_shares,
       CAST(COUNT(*) AS BIGINT) AS total
FROM ticket_transfer
"""

CASHLESS_SPEND_BY_FIXTURE_SQL = """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(value_cents) AS BIGINT) AS total_cents,
       CAST(COALESCE(SUM(CASE WHEN order_reference IS NULL THEN value_cents END), 0) AS BIGINT) AS unattributed_cents
FROM cashless_transaction GROUP BY product_id
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'ticket_lines' AS name, CAST(COUNT(*) AS BIGINT) AS n FROM ticket_line
UNION ALL SELECT 'scans', CAST(COUNT(*) AS BIGINT) FROM access_scan
UNION ALL SELECT 'cashless', CAST(COUNT(*) AS BIGINT) FROM cashless_transaction
UNION ALL SELECT 'fixtures', CAST(COUNT(*) FILTER (WHERE product_type = 'Match') AS BIGINT) FROM product_catalogue
"""


def _dup_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, '{key}' AS column_name, "
        f"CAST((SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)) AS BIGINT) AS violations"
    )


def _null_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}', 'not_null', '{col}', CAST((SELECT COUNT(*) FROM {table} WHERE {col} IS NULL) AS BIGINT)"
    )


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [
        part
        for table, key in KEYS.items()
        if key is not None
        for part in [_dup_sql(table, key), _null_sql(table, key)] + [_null_sql(table, c) for c in REQUIRED.get(table, ())]
    ]
)

JOIN_KEY_DUPLICATES_SQL = """
WITH i AS (SELECT ticket_identifier, COUNT(*) AS n FROM ticket_line WHERE ticket_identifier IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1),
     s AS (SELECT ticket_line_id, product_id, COUNT(*) AS n FROM ticket_transfer
           WHERE ticket_line_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1),
     w AS (SELECT ticket_line_id, COUNT(*) AS n FROM ticket_transfer
           WHERE ticket_line_id IS NOT NULL AND product_id IS NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT 'ticket_identifier' AS join_key, CAST(COUNT(*) AS BIGINT) AS duplicated_values, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_involved FROM i
UNION ALL SELECT 'seat_share', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM s
UNION ALL SELECT 'whole_transfer', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM w
"""


def _long_sql(check: str, body: str, metrics: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{check}' AS check_name, CAST(NULL AS VARCHAR) AS dimension, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM ({body})"
        for m in metrics
    )


DEFECT_AUDIT_REPORT_SQL = "\nUNION ALL ".join(
    [
        _long_sql("audit_missing_identifier", MISSING_IDENTIFIER_SHARE_SQL, ["total_scans", "unattributable", "pct"]),
        _long_sql("audit_null_status", NULL_STATUS_SHARE_SQL, ["total_lines", "unclassified", "pct"]),
        _long_sql("audit_label_cardinality", LABEL_CARDINALITY_SQL, ["labels_in_data", "actual_categories"]),
        _long_sql("audit_uncastable_dates", UNCASTABLE_DATE_SHARE_SQL, ["total_transactions", "uncastable", "pct"]),
        _long_sql("audit_missing_order_ref", MISSING_ORDER_REF_SHARE_SQL, ["total_rows", "unattributable", "pct"]),
        "SELECT 'audit_catalogue_mix', product_type, 'products', CAST(COUNT(*) AS DOUBLE) FROM product_catalogue GROUP BY product_type",
        _long_sql("audit_transfer_kinds", TRANSFER_KINDS_SQL, ["whole_ticket_transfers", "single_fixture_seat_shares", "total"]),
    ]
)
