"""Loading a batch into a stored table: the three insert disciplines.

- ``append_rows``: every row is inserted under a new id; replaying the batch
  inserts it again.
- ``insert_if_absent``: rows whose natural key is already stored are left
  out; the batch is compared with the table only, so a NULL key (which never
  matches) is inserted every time.
- ``insert_ignore_conflicts``: rows whose key is stored or appears earlier in
  the batch (by an explicit order) are left out.

Each returns ``(next table state, rows inserted)``. New ids continue after the
largest stored id and follow the batch's explicit order, so they do not
depend on how the batch is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.operators.keys import assign_dense_ids


def largest_id(table: DataFrame, id_col: str) -> Column:
    """The table's largest id as a scalar subquery, 0 for an empty table."""
    return F.coalesce(table.select(F.max(id_col)).scalar(), F.lit(0))


def _with_ids(target: DataFrame, rows: DataFrame, id_col: str | None, order_by: Sequence[str] | None) -> DataFrame:
    if id_col is None:
        return rows
    numbered = assign_dense_ids(rows, list(order_by or []), id_col, largest_id(target, id_col))
    return numbered.select(*target.columns)


def append_rows(target: DataFrame, batch: DataFrame, id_col: str | None = None, order_by: Sequence[str] | None = None):
    new = _with_ids(target, batch, id_col, order_by)
    return target.unionByName(new), new


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], id_col: str | None = None, order_by: Sequence[str] | None = None
):
    stored = target.select(*keys).dropna().distinct()
    new = batch.join(stored, list(keys), "left_anti")
    new = _with_ids(target, new, id_col, order_by)
    return target.unionByName(new), new


def insert_ignore_conflicts(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: str):
    """Keep each key's first batch row by ``order_by`` (a map-side combined
    ``min_by``), then leave out keys already stored."""
    others = [c for c in batch.columns if c not in keys]
    first = batch.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_by)).alias("_row"))
    first = first.select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    new = first.join(target.select(*keys).dropna(), list(keys), "left_anti").select(*target.columns)
    return target.unionByName(new), new
