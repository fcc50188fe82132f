"""Comparing Spark results with DuckDB statements of the same query.

Rows are compared as multisets. Doubles are compared with a relative
tolerance, since sums of doubles depend on the order of addition.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb

TABLES = ("panel_scores", "indicator_facts", "score_predictions", "indicator_catalog", "dimension_weights", "filter_requests", "sheet_headers")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def unmatched(a_rows: list[tuple], b_rows: list[tuple]) -> tuple[list, list]:
    """Rows of each side with no partner on the other (doubles within tolerance)."""
    a, b = Counter(a_rows), Counter(b_rows)
    only_a, only_b = a - b, b - a
    pool = defaultdict(list)
    for r, n in only_b.items():
        pool[_exact_part(r)].extend([r] * n)
    left = []
    for r, n in only_a.items():
        for _ in range(n):
            cands = pool.get(_exact_part(r), [])
            hit = next((i for i, c in enumerate(cands) if _close(r, c)), None)
            if hit is None:
                left.append(r)
            else:
                cands.pop(hit)
    right = [r for rs in pool.values() for r in rs]
    return left, right


def diff(spark_df, con, sql: str) -> tuple[list, list]:
    cols = spark_df.columns
    return unmatched(spark_rows(spark_df), duck_rows(con, sql, cols))
