"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "search_sessions",
    "log_lines",
    "feedback_posts",
    "session_messages",
    "saved_model",
    "attr_params",
    "exam_params",
    "rank_requests",
    "rank_changelog",
    "click_rules",
    "events",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(v):
    if isinstance(v, Row):
        return {k: plain(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [plain(x) for x in v]
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    if isinstance(v, dict):
        return (2, tuple((k, _key(x)) for k, x in sorted(v.items())))
    if isinstance(v, list):
        return (3, tuple(_key(x) for x in v))
    return (4, repr(v))


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    left = sorted((tuple(plain(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(plain(x) for x in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        if not close(list(a), list(b)):
            return False, f"first difference: spark {a} duckdb {b}"
    return True, ""
