"""Helpers that compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from runlens.plans import sql as reference_sql

TABLES = ["init_log", "exec_log", "log_landing", "day_intervals", "job_salary"]


def norm(v):
    """A hashable, engine-neutral form of a value (times as text, intervals as microseconds)."""
    if v is None:
        return None
    if isinstance(v, dt.timedelta):
        return ("interval", v // dt.timedelta(microseconds=1))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict(recursive=False).values())
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Differences between the two results as (missing_in_spark, extra_in_spark, column_mismatch)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    col_issue = None if [c.lower() for c in s_cols] == [c.lower() for c in d_cols] else (s_cols, d_cols)
    s = Counter(norm(r) for r in s_rows)
    d = Counter(norm(r) for r in d_rows)
    missing = list((d - s).elements())[:limit]
    extra = list((s - d).elements())[:limit]
    return missing, extra, col_issue, (len(s_rows), len(d_rows))


def read_sql(name: str) -> str:
    return reference_sql.load(name)
