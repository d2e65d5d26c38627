"""Set-based updates and deletes on immutable tables.

``UPDATE t SET c = v WHERE p`` becomes one projection that picks the new
value where ``p`` is TRUE; ``DELETE FROM t WHERE p`` keeps every row where
``p`` is not TRUE (a NULL predicate keeps the row, as in SQL). Both return
the next table state; derived columns are recomputed afterwards so that they
never go stale.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import full_name, line_total, signed_hours


def _is_true(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object], matched: str | None = None) -> DataFrame:
    """Set the given columns on rows where ``predicate`` is TRUE, keeping
    every other row and column as stored. With ``matched`` the result also
    flags the rows the update matched (changed or not)."""
    hit = _is_true(predicate)
    values = {
        c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)).cast(df.schema[c].dataType)
        for c, v in assignments.items()
    }
    out = df.withColumns(values)
    return out.withColumn(matched, hit) if matched else out


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that survive ``DELETE ... WHERE predicate``: NULL keeps the row."""
    return df.where(~_is_true(predicate))


def affected_rows(df: DataFrame, predicate: Column) -> Column:
    """A scalar subquery: how many rows the predicate matches."""
    return df.select(F.count_if(_is_true(predicate))).scalar()


# Derived columns of the stored tables, recomputed after every load or update.
DERIVED = {
    "staff": {"full_name": lambda: full_name()},
    "shifts": {"hours_worked": lambda: signed_hours()},
    "order_items": {"line_total": lambda: line_total()},
}


def refresh_derived(df: DataFrame, table: str) -> DataFrame:
    """Recompute the table's derived columns from its stored columns."""
    exprs = {name: make() for name, make in DERIVED.get(table, {}).items()}
    return df.withColumns(exprs) if exprs else df
