"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def assert_same_rows(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert that ``df`` and the DuckDB statement return the same columns
    (by name, in order) and the same rows, ignoring order. Returns the row count."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"columns differ: {df.columns} vs {rel.columns}"
    if columns:
        assert list(df.columns) == columns
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(rel.fetchall())
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duckdb={sum(want.values())}\n"
            f"  only in duckdb: {missing}\n  only in spark: {extra}"
        )
    return sum(got.values())


def explain_text(df: DataFrame, mode: str = "formatted") -> str:
    """The printed physical plan of ``df``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
