"""Compare a Spark result with an independent SQL engine over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sales_txns", "sales_reps", "products", "rep_changes", "sale_orders")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return v.item()
        except Exception:
            return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(spark_rows, sql_rows, rel=1e-9, abs_tol=1e-6):
    a = sorted(spark_rows, key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        assert all(_same(p, q, rel, abs_tol) for p, q in zip(x, y)), f"rows differ:\n spark {x}\n sql   {y}"


def check_against_sql(df, sql: str, base_dir: str, columns=None, **tol):
    cols = columns or df.columns
    con = duck(base_dir)
    rel = con.sql(sql)
    sql_cols = rel.columns
    sql_rows = rel.fetchall()
    idx = [sql_cols.index(c) for c in cols]
    assert_same_rows(rows_of(df, cols), [tuple(r[i] for i in idx) for r in sql_rows], **tol)
