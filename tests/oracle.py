"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("account_holders", "bank_products", "bank_transactions", "bank_balances", "bank_contacts",
          "decision_log", "action_eligibility", "action_catalog")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-7, key_cols=None) -> list[str]:
    """Problems found comparing the Spark frame with the SQL result (empty = equal)."""
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    right = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} sql {names}")
        return problems
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} sql {len(right)}")
    idx = [cols.index(k) for k in key_cols] if key_cols else list(range(len(cols)))
    left.sort(key=lambda r: _key([r[i] for i in idx]))
    right.sort(key=lambda r: _key([r[i] for i in idx]))
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row differs: spark {a} sql {b}")
            if len(problems) > 5:
                break
    return problems
