"""Compare a Spark result with a DuckDB result as multisets of rows.

Floats compare to a relative and absolute tolerance (window averages may sum
in a different order), NaN equals NaN, dates and timestamps compare as UTC
values, arrays element by element.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bar_store", "quote_feed", "fetch_runs", "watchlist", "api_lookups", "trading_calendar")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in filter(lambda name: os.path.exists(f"{data_dir}/{name}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, 1, 0.0) if math.isnan(v) else (2, 0, round(v, 6)))
        elif isinstance(v, tuple):
            out.append((3, 0, str([round(x, 6) if isinstance(x, float) else x for x in v])))
        elif v is None:
            out.append((0, 0, ""))
        else:
            out.append((1, 0, str(v)))
    return out


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_cols, spark_rows, duck_cols, duck_rows, rel=1e-9, limit=5) -> list[str]:
    """Problems found, empty when the results match."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        if not all(close(u, v, rel) for u, v in zip(x, y)):
            problems.append(f"row differs:\n  spark  {x}\n  duckdb {y}")
            if len(problems) >= limit:
                break
    return problems
