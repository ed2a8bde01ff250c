"""Run reference SQL in DuckDB over an estate folder and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

from tests.conftest import ESTATE


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ESTATE:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "DATE": "date"}


def run_sql(root: Path, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [(d[0], _TYPES.get(str(d[1]), str(d[1]))) for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, root: Path, sql: str, ordered: bool = False) -> None:
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cols, duck_rows = run_sql(root, sql)
    spark_cols = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert spark_cols == cols, (spark_cols, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in spark_rows] == [tuple(_norm(v) for v in r) for r in duck_rows]
    else:
        a, b = normalise(spark_rows), normalise(duck_rows)
        if a != b:
            extra = [r for r in a if r not in b][:5]
            missing = [r for r in b if r not in a][:5]
            raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {extra}; only in SQL {missing}")
