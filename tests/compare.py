"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("sensor_messages", "mqtt_messages", "sensor_points", "sensor_readings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", round(float(v), 9))
    return v


def norm_rows(rows):
    return collections.Counter(tuple(norm_value(v) for v in r) for r in rows)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql, columns=None):
    """(only in Spark, only in DuckDB) row counters; both empty when the results agree."""
    columns = list(columns or spark_df.columns)
    a = norm_rows(spark_rows(spark_df, columns))
    b = norm_rows(duck_rows(con, sql, columns))
    return a - b, b - a
