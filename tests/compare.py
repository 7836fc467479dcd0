"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal,)):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return format(decimal.Decimal(v).quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows, columns, order) -> Counter:
    idx = [columns.index(c) for c in order]
    return Counter(tuple(norm_value(r[i]) for i in idx) for r in rows)


def compare(spark_df, folder: str, sql: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, as multisets (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    missing = [c for c in s_cols if c not in d_cols]
    assert not missing, f"reference lacks columns {missing}"
    a = multiset(s_rows, s_cols, s_cols)
    b = multiset(d_rows, d_cols, s_cols)
    return a - b, b - a
