"""Compare a job's rows with the rows of its reference SQL over the same tables."""

import math
import os

import duckdb

from auditlens.sources.schemas import RAW_SCHEMAS


def duck(raw_dir: str):
    con = duckdb.connect()
    for t in RAW_SCHEMAS:
        path = os.path.join(raw_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(raw_dir: str, sql: str):
    con = duck(raw_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat() == b.isoformat()
    try:
        from decimal import Decimal
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    except Exception:
        pass
    return a == b


def assert_same_rows(df, raw_dir, sql, key=None, ordered=False, tol=1e-9):
    """Compare a Spark result with the reference SQL, row for row."""
    cols, expected = oracle_rows(raw_dir, sql)
    got_rows = [r.asDict() for r in df.collect()]
    assert list(df.columns) == list(cols), f"columns {df.columns} != {cols}"
    assert len(got_rows) == len(expected), f"{len(got_rows)} rows != {len(expected)}"

    def sort_key(r):
        ks = key or cols
        return tuple((r[k] is None, str(r[k]) if not isinstance(r[k], (int, float)) else r[k]) for k in ks)

    if not ordered:
        got_rows = sorted(got_rows, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for g, e in zip(got_rows, expected):
        for c in cols:
            assert _close(g[c], e[c], tol), f"{c}: {g[c]!r} != {e[c]!r} in {g} vs {e}"
