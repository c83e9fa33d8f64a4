"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = (
    "households", "members", "diary", "enterprises", "other_income", "parcels", "plots", "crop_lines",
    "livestock", "assets", "units", "areas", "customer", "orders", "lineitem", "nation", "region",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def compare(df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols = df.columns
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    duck_rows = [tuple(_norm(v) for v in r) for r in res]

    def key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)

    a, b = sorted(spark_rows, key=key), sorted(duck_rows, key=key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
