"""Reducing change feeds and repeated deliveries to one row per key.

The order feed holds one row per change of an order, and order lines may be
entered again or delivered twice. These operators pick one row per key with a
``max_by`` / ``min_by`` for each wanted column. Spark combines rows map-side
before the shuffle, so a key that holds a third of the rows costs one partial row
per map task instead of a third of the data in one reducer. Columns of fixed
width are reduced by hash; with a text column among them Spark sorts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import line_amount, line_total
from brigade.session import shuffle_partitions


#: Order lines that one task sorts, about 100 MB in memory.
LINES_A_PARTITION = 1_000_000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(
    rows: DataFrame,
    key: str | Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
    distinct_count: str | None = None,
) -> DataFrame:
    """One row per key, taken from the row with the greatest ``order_by``.

    Rows that tie on ``(key, order_by)`` must be identical copies, so the
    choice among them does not matter. ``distinct_count`` names an optional
    int column counting the distinct ``order_by`` values of the key (the
    number of distinct changes when equal keys and times are copies).
    """
    keys = _keys(key)
    columns = list(columns) if columns is not None else [c for c in rows.columns if c not in keys]
    aggs = [F.max_by(c, order_by).alias(c) for c in columns]
    if distinct_count:
        aggs.append(F.count_distinct(order_by).cast("int").alias(distinct_count))
    return rows.groupBy(*keys).agg(*aggs)


def earliest_per_key(
    rows: DataFrame, key: str | Sequence[str], order_by: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key, taken from the row with the smallest ``order_by``."""
    keys = _keys(key)
    columns = list(columns) if columns is not None else [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.min_by(c, order_by).alias(c) for c in columns])


ORDER_STATE_COLUMNS = ("table_id", "staff_id", "ordered_at", "status", "total_amount", "changed_at")


def current_orders(guest_orders: DataFrame, columns: Sequence[str] = ORDER_STATE_COLUMNS, changes: bool = False) -> DataFrame:
    """The current state of every order: its change with the greatest changed_at.

    Arrival order does not matter, so a late change still wins when it is the
    newest; replayed deliveries tie with themselves and change nothing.
    """
    return latest_per_key(
        guest_orders.select("order_id", *dict.fromkeys([*columns, "changed_at"])),
        "order_id",
        "changed_at",
        columns,
        distinct_count="changes" if changes else None,
    )


def first_lines(order_items: DataFrame, with_total: bool = True, columns: Sequence[str] = ("quantity", "unit_price")) -> DataFrame:
    """Order lines under their ``(order_id, item_id)`` key: the first entry of
    each key by received_at, with its line total as money and its amount
    for sums, which is never too large."""
    lines = earliest_per_key(
        order_items.select("order_id", "item_id", "received_at", *[c for c in columns if c != "received_at"]),
        ["order_id", "item_id"],
        "received_at",
        columns,
    )
    return lines.withColumns({"line_total": line_total(), "line_amount": line_amount()}) if with_total else lines


def lines_by_order(order_items: DataFrame) -> DataFrame:
    """The same lines as ``first_lines``, clustered and sorted by order_id.

    Few line keys repeat, so reducing them before the shuffle saves little.
    One sort picks each key's first entry and also serves a join by order; a
    task holds its lines once, not in a hash table for each step. The number of
    partitions follows the table's rows, which Parquet counts from its footers, so
    that a task's memory doesn't grow with the table, and it is given, so that
    adaptive execution doesn't merge them."""
    partitions = max(shuffle_partitions(order_items.sparkSession), -(-order_items.count() // LINES_A_PARTITION))
    arrival = F.col("received_at").asc_nulls_last()
    entries = order_items.select("order_id", "item_id", "received_at", "quantity", "unit_price").repartition(partitions, "order_id")
    entry = F.row_number().over(Window.partitionBy("order_id", "item_id").orderBy(arrival))
    known = F.col("received_at").isNotNull()
    return entries.withColumn("_entry", entry).where(F.col("_entry") == 1).select(
        "order_id", "item_id", *[F.when(known, F.col(c)).alias(c) for c in ("quantity", "unit_price")]
    ).withColumns({"line_total": line_total(), "line_amount": line_amount()})


def distinct_line_keys(order_items: DataFrame) -> DataFrame:
    """The distinct ``(order_id, item_id)`` keys of the line table."""
    return order_items.select("order_id", "item_id").distinct()
