"""Putting a raw batch into a table's declared shape.

A default fills a column that the batch omits, never an explicit NULL, so
``apply_defaults`` adds missing columns only and does not use ``fillna``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.model import TableSpec


class UnknownColumns(ValueError):
    """The batch has columns the table does not declare."""


def apply_defaults(batch: DataFrame, spec: TableSpec, extra_defaults: dict | None = None) -> DataFrame:
    """Add each declared column the batch omits, with its default or NULL. A
    default may be a function that makes a column, such as the load time."""
    defaults = {**spec.defaults, **(extra_defaults or {})}
    values = {c: value() if callable(value) else value for c, value in defaults.items()}
    missing = {c.name: F.lit(values.get(c.name)).cast(c.dtype) for c in spec.columns if c.name not in batch.columns}
    return batch.withColumns(missing) if missing else batch


def conform(batch: DataFrame, spec: TableSpec, allow_extra: tuple[str, ...] = ()) -> DataFrame:
    """Declared column order and types; unknown columns are an error."""
    extra = [c for c in batch.columns if c not in spec.column_names and c not in allow_extra]
    if extra:
        raise UnknownColumns(f"{spec.name}: undeclared columns {extra}")
    filled = apply_defaults(batch, spec)
    return filled.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
