"""Compare a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

FEED_TABLES = (
    "trade_messages",
    "trade_ticks",
    "market_payloads",
    "market_snapshots",
    "sentiment_payloads",
    "sentiment_readings",
)

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "tickmart", "plans", "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", None)
        return ("f", v)
    if hasattr(v, "as_tuple"):
        return ("f", float(v))
    return ("v", v)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((x[0], f"{x[1]:.9g}") if x[0] == "f" else (x[0], str(x[1])) for x in row)


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, ordered: bool = False):
    """Equal as multisets (or sequences when ``ordered``), floats within 1e-9 relative."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        ca, cb = Counter(map(_key, a)), Counter(map(_key, b))
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        raise AssertionError(f"{len(bad)} rows differ; spark only {only_a}; duckdb only {only_b}")
