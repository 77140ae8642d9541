"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("line_items", "log_file_lines", "run_requests")


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False):
    """Equal multisets of rows (or equal sequences when ``ordered``)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if ordered:
        pairs = zip(actual, expected)
    else:
        key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
        pairs = zip(sorted(actual, key=key), sorted(expected, key=key))
    bad = [(a, e) for a, e in pairs
           if len(a) != len(e) or not all(_close(x, y) for x, y in zip(a, e))]
    if bad and not ordered:
        # fall back to a multiset comparison on normalised values
        ca = Counter(tuple(_norm(x) for x in r) for r in actual)
        ce = Counter(tuple(_norm(x) for x in r) for r in expected)
        if ca == ce:
            return
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
