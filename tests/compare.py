"""Compare a Spark DataFrame with DuckDB rows as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["sessions", "logins", "version_feed", "tracked_clients", "audit_config", "deprecation_history"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = Counter()
    for row in df.select(cols).collect():
        vals = []
        for f, v in zip(df.schema.fields, row):
            if isinstance(f.dataType, T.TimestampType) and v is not None:
                v = dt.datetime.fromisoformat(v).isoformat(sep=" ")
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def diff(spark_df: DataFrame, con, sql: str) -> str:
    """Empty when both sides hold the same rows; otherwise a short description."""
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only in spark {sum(only_a.values())}: {list(only_a)[:3]}; "
        f"only in duckdb {sum(only_b.values())}: {list(only_b)[:3]}"
    )
