"""Compare a Spark DataFrame with a DuckDB query as multisets of rows.

Nested values are normalised to plain tuples, decimals to strings and
doubles to a fixed number of significant digits, so two engines that
compute the same exact values compare equal regardless of row order.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("order_docs", "order_feed", "customer_totals")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, float):
        if math.isnan(v) or v == 0.0:
            return 0.0 if v == 0.0 else "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows: Iterable, digits: int = 10) -> collections.Counter:
    return collections.Counter(_norm(tuple(r), digits) for r in rows)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff(df: DataFrame, sql: str, tables_dir: str, digits: int = 10) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(sql, tables_dir)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} duckdb {cols}"
    got = normalise(df.collect(), digits)
    want = normalise(expected, digits)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return (f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}")
