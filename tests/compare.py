"""Helpers to compare a Spark result with a DuckDB result, row order ignored."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["instances", "configurations", "database_catalog", "cached_plans", "wait_stats",
          "error_log", "db_files", "table_columns", "index_partitions", "foreign_keys",
          "object_stats", "release_pages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit=5):
    a, b = set(spark_rows), set(duck_rows)
    return {"spark_only": sorted(a - b, key=_key)[:limit], "sql_only": sorted(b - a, key=_key)[:limit],
            "counts": (len(spark_rows), len(duck_rows))}
