"""Estate tables: declared schemas, typed loading, stream sources and writing."""

from matchday.sources.estate import (
    ESTATE_TABLES,
    KEYS,
    REQUIRED,
    SCHEMAS,
    Estate,
    estate_ingest,
    load_estate,
    load_table,
    stream_table,
    table_path,
    write_estate,
)

__all__ = [
    "ESTATE_TABLES",
    "KEYS",
    "REQUIRED",
    "SCHEMAS",
    "Estate",
    "estate_ingest",
    "load_estate",
    "load_table",
    "stream_table",
    "table_path",
    "write_estate",
]
