"""Comparing a Spark result with rows from a reference SQL query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "samples", "docs", "doc_labels", "ratings", "baskets", "survival", "pipeline_specs", "strategy_specs",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return [float(x) for x in v.toArray()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            close(x, y, rel, abs_tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_rows: list[dict], sql_rows: list[dict], key: list[str], rel: float = 1e-6, abs_tol: float = 1e-9) -> list:
    """Differences between two row sets matched by ``key`` (empty when they agree)."""

    def k(r):
        return tuple(str(_norm(r[c])) for c in key)

    left = {k(r): r for r in spark_rows}
    right = {k(r): r for r in sql_rows}
    problems = []
    if len(left) != len(spark_rows):
        problems.append(("duplicate keys in result", len(spark_rows) - len(left)))
    for key_value in sorted(set(left) | set(right)):
        a, b = left.get(key_value), right.get(key_value)
        if a is None or b is None:
            problems.append(("missing", key_value, "result" if a is None else "sql"))
            continue
        for c in b:
            if not close(a[c], b[c], rel, abs_tol):
                problems.append(("value", key_value, c, a[c], b[c]))
    return problems
