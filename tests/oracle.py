"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["exposure_events", "exposures_current", "scan_files", "event_feed", "quarantined_files"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if hasattr(v, "is_finite") and not isinstance(v, bool):
        return float(v)
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def compare(spark_df, con, sql: str, ordered: bool = True) -> list[str]:
    """Return a list of differences (empty when the results agree).

    With ``ordered`` the rows must come in the same order; otherwise they are
    compared as multisets.
    """
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(r) for r in cur.fetchall()]
    problems = []
    if list(spark_df.columns) != want_cols:
        problems.append(f"columns {spark_df.columns} != {want_cols}")
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"row {i}: {g} != {w}")
            if len(problems) > 5:
                break
    return problems
