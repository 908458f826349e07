"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import grossnet

SQL_DIR = Path(grossnet.__file__).resolve().parent / "sql"

TABLES = ["dim_customer", "dim_market", "dim_product", "fact_sales_monthly",
          "fact_forecast_monthly", "gross_price", "manufacturing_cost", "freight_cost",
          "pre_invoice_deductions", "post_invoice_deductions"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the tables under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    numbers = (float, int, decimal.Decimal)
    if isinstance(a, numbers) and isinstance(b, numbers) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, expected: tuple[list[str], list[tuple]],
            order_sensitive: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and the expected rows (empty when equal)."""
    names, exp_rows = expected
    if spark_df.columns != names:
        return [f"columns differ: {spark_df.columns} vs {names}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in exp_rows]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    if not order_sensitive:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"row {i}: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems
