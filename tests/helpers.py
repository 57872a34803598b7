"""Comparison helpers: results as sorted multisets of plain values."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ("cdc_messages", "cdc_repairs", "payment_books", "fee_lines", "dealers", "documents")


def plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(records, columns):
    return Counter(tuple(plain(r[c]) for c in columns) for r in records)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def assert_same(spark_df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    g, e = rows_of(got, cols), rows_of(expected, cols)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
