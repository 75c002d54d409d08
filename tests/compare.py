"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("access_lines", "request_archive", "ingest_batches")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql, digits=6, ordered=False, rel=None, order_keys=None):
    """Rows agree as multisets; with ``ordered`` the order agrees too.

    ``order_keys`` names the sort columns when rows tied on them may come in
    any order: then only the sequence of those columns must agree.
    """
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    names = [d[0] for d in con.execute(sql).description]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    if order_keys:
        idx = [names.index(k) for k in order_keys]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
        ordered = False
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in got]
        b = [tuple(_norm(v, digits) for v in r) for r in want]
    else:
        a, b = rows_of(got, digits), rows_of(want, digits)
    if rel is None:
        assert a == b, next((x, y) for x, y in zip(a, b) if x != y)
    else:
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=rel), (x, y)
                else:
                    assert u == v, (x, y)
