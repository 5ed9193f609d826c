"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

from pulsekit.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def mismatch(df, con, sql: str) -> str | None:
    """A description of the first difference, or ``None`` when equal."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    if df.columns != cols:
        return f"columns {df.columns} vs {cols}"
    got, want = _sorted(tuple(r) for r in df.collect()), _sorted(cur.fetchall())
    if len(got) != len(want):
        return f"{len(got)} rows vs {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, (int, float)) and abs(x - y) <= 1e-6 * max(1.0, abs(y)):
                continue
            return f"{a} vs {b}"
    return None
