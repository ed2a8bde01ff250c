"""Declared schemas, keys and required columns of the seven estate tables.

Ids, status codes and cents are BIGINT, prices DOUBLE, everything else STRING, datetimes
included: exports carry them as free text and cleaning happens in its own step. Parquet reads
every column as nullable and nothing here is enforced at load time; the declared keys and
required columns are checked by ``constraint_violations`` instead.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


_L, _D, _S = LongType(), DoubleType(), StringType()

SCHEMAS: dict[str, StructType] = {
    "product_catalogue": _struct(
        ("product_id", _L), ("product_name", _S), ("product_type", _S), ("product_date", _S)
    ),
    "ticket_payment": _struct(("transaction_id", _L), ("status", _L), ("price", _D), ("payment_date", _S)),
    "ticket_line": _struct(
        ("ticket_line_id", _L),
        ("transaction_id", _L),
        ("product_id", _L),
        ("product_type", _S),
        ("status", _L),
        ("operation", _L),
        ("price", _D),
        ("purchaser_fan_id", _L),
        ("category_label", _S),
        ("category_canonical", _S),
        ("ticket_identifier", _S),
    ),
    "ticket_transfer": _struct(
        ("ticket_line_id", _L), ("product_id", _L), ("from_fan_id", _L), ("to_fan_id", _L), ("transferred_at", _S)
    ),
    "access_scan": _struct(
        ("scan_id", _L), ("product_id", _L), ("ticket_identifier", _S), ("scanned_at", _S), ("gate", _S)
    ),
    "cashless_transaction": _struct(
        ("cashless_id", _L),
        ("product_id", _L),
        ("order_reference", _S),
        ("status", _S),
        ("action", _S),
        ("value_cents", _L),
        ("occurred_at", _S),
    ),
    "fan": _struct(("fan_id", _L), ("email", _S)),
}

#: The seven tables in load order.
ESTATE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

#: Declared key of each table; transfers have none.
KEYS: dict[str, str | None] = {
    "product_catalogue": "product_id",
    "ticket_payment": "transaction_id",
    "ticket_line": "ticket_line_id",
    "ticket_transfer": None,
    "access_scan": "scan_id",
    "cashless_transaction": "cashless_id",
    "fan": "fan_id",
}

#: Columns declared NOT NULL besides the key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "product_catalogue": ("product_name", "product_type", "product_date"),
}
