"""Typed loading, streaming and writing of the seven estate tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.schemas import ESTATE_TABLES, KEYS, REQUIRED, SCHEMAS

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
    "write_tables",
]


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` under ``root``: ``root/name.parquet`` by default."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def load_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one table with its declared schema; filters and projections reach the Parquet scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name, suffix))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    suffix: str = ".parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The path is given as a one-name glob, so a table stored as a single file streams as well as
    one stored as a folder of files that keeps growing.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}{suffix}}}")


@dataclass(frozen=True)
class Estate:
    """The seven raw tables of one season, as lazy DataFrames."""

    product_catalogue: DataFrame
    ticket_payment: DataFrame
    ticket_line: DataFrame
    ticket_transfer: DataFrame
    access_scan: DataFrame
    cashless_transaction: DataFrame
    fan: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_estate(spark: SparkSession, root: str, suffix: str = ".parquet") -> Estate:
    """Typed scan of the seven tables under ``root``."""
    return Estate(**{name: load_table(spark, root, name, suffix) for name in ESTATE_TABLES})


def write_tables(tables: dict[str, DataFrame], path: str, mode: str = "overwrite", partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each DataFrame to ``path/<name>`` as Parquet; independent writes run as concurrent jobs.

    Each table is its own Spark job; submitting them together lets small tables share the
    cluster instead of queueing one behind another. Returns the written paths by name.
    """
    root = path.rstrip("/")

    def put(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        target = f"{root}/{name}"
        writer = df.write.mode(mode)
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(target)
        return name, target

    if len(tables) <= 1:
        return dict(put(item) for item in tables.items())
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        return dict(pool.map(put, tables.items()))


def write_estate(
    tables: Estate | dict[str, DataFrame],
    path: str,
    mode: str = "overwrite",
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write each table to ``path/<name>`` as Parquet, replacing the previous load.

    ``partition_by`` optionally names partition columns per table, e.g. ``product_id`` for
    scans and cashless rows so that fixture filters prune whole folders.
    """
    tables = tables.tables() if isinstance(tables, Estate) else dict(tables)
    return write_tables(tables, path, mode, partition_by)


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row for table ``name``: ``table_name, rows, key_nulls, duplicate_keys, required_nulls``.

    Grouping on the declared key gives both key checks in one shuffle with map-side partial
    counts; rows with a NULL required column ride along as a per-group sum. A table without a
    key is counted without a shuffle and reports 0 for the key checks.
    """
    key = KEYS.get(name)
    required = REQUIRED.get(name, ())
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    if key is None:
        prof = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("required_nulls"))
        return prof.select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("long"),
            F.lit(0).cast("long").alias("key_nulls"),
            F.lit(0).cast("long").alias("duplicate_keys"),
            F.col("required_nulls").cast("long"),
        )
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(missing).alias("_missing"))
    prof = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("key_nulls"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum("_missing"), F.lit(0)).alias("required_nulls"),
    )
    return prof.select(
        F.lit(name).alias("table_name"),
        *[F.col(c).cast("long") for c in ("rows", "key_nulls", "duplicate_keys", "required_nulls")],
    )


def estate_ingest(spark: SparkSession, source_root: str, target_root: str, suffix: str = ".parquet") -> DataFrame:
    """Load the seven raw exports with their declared schemas and write them as typed tables.

    Each table is written to ``target_root/<name>`` with overwrite, so a rerun after a stop
    replaces any partial load and leaves the same tables. Nothing is dropped, fixed or
    deduplicated. Returns one row per table: ``table_name, rows, key_nulls, duplicate_keys,
    required_nulls``, computed over the written tables.
    """
    written = write_estate(load_estate(spark, source_root, suffix), target_root)
    parts = [table_profile(spark.read.schema(SCHEMAS[name]).parquet(written[name]), name) for name in ESTATE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ingest_row_sql(name: str) -> str:
    key = KEYS.get(name)
    required = REQUIRED.get(name, ())
    key_nulls = f"COUNT(*) FILTER (WHERE {key} IS NULL)" if key else "0"
    dups = (
        f"(SELECT COUNT(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1))"
        if key
        else "0"
    )
    req = f"COUNT(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in required)})" if required else "0"
    return (
        f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST({key_nulls} AS BIGINT) AS key_nulls, "
        f"CAST({dups} AS BIGINT) AS duplicate_keys, CAST({req} AS BIGINT) AS required_nulls FROM {name}"
    )


#: Reference SQL (DuckDB, tables registered as views under their names) for the ingest report.
ESTATE_INGEST_REPORT_SQL = "\nUNION ALL ".join(_ingest_row_sql(name) for name in ESTATE_TABLES)
