"""Run reference SQL with DuckDB over the same Parquet tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(data_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{file}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, data_dir: str, sql: str, columns=None) -> int:
    """Assert that a Spark DataFrame and a DuckDB query give the same multiset of rows over
    ``columns`` (default: the SQL's columns). Returns the row count."""
    cols, rows = duck_rows(data_dir, sql)
    columns = list(columns or cols)
    idx = [cols.index(c) for c in columns]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()), key=repr)
    if want != got:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"rows differ on {columns}: {len(want)} expected, {len(got)} got; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
