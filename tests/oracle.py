"""DuckDB over the same parquet tables, to check Spark results against reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "monthly_panel", "studies", "member_sales", "portfolio_totals", "products", "markets",
    "sampler_draws", "sampler_fitted",
)


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _coarse(v):
    """Sort key: floats to 4 significant digits, so both engines' rows line up."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.4g}")
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows(records):
    return sorted((tuple(r) for r in records), key=lambda r: repr(tuple(_coarse(v) for v in r)))


def spark_rows(df):
    return rows(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return rows(con.execute(sql).fetchall())


def same_rows(got, want) -> bool:
    """Equal row multisets, floats within a relative 1e-9."""
    return len(got) == len(want) and all(_close(tuple(a), tuple(b)) for a, b in zip(got, want))
