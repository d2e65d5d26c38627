"""Merging records that stand for the same thing: seating tables that share a
number and menu items that share a name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators.feed import current_orders, earliest_per_key
from brigade.plans.common import CURRENT_ORDERS_CTE, Tables
from brigade.session import checkpointed
from brigade.sources.sinks import publish_together, published_paths

MERGED = ("dining_tables", "menu_items", "orders", "order_items")
LINE_KEY = ["order_id", "item_id"]


def merge_groups(records: DataFrame, record_id: str, natural_key: str) -> DataFrame:
    """Each record of a group with the same natural key, and the one that stays:
    (record_id, kept_id). Records without others in their group are left out."""
    groups = records.groupBy(natural_key).agg(F.min(record_id).alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return records.select(record_id, natural_key).join(groups, natural_key).select(record_id, "kept_id")


def merged_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """The lines of grouped items under the item that stays, one for each order:
    the first received, on a tie that of the smallest item. ``item_id`` is the new
    item, ``former_id`` the line's own."""
    rest = [c for c in lines.columns if c not in LINE_KEY]
    first = F.min(F.struct("received_at", F.col("item_id").alias("former_id"), *(c for c in rest if c != "received_at"))).alias("_line")
    return lines.join(items, "item_id").groupBy("order_id", F.col("kept_id").alias("new_id")).agg(first).select(
        "order_id", F.col("new_id").alias("item_id"), "_line.former_id", *(F.col(f"_line.{c}") for c in rest)
    )


def merge_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each removed record, the one that stays, and how many of its orders or
    lines moved there or were dropped. ``tables`` are the current MERGED ones."""
    seats = merge_groups(tables["dining_tables"], "table_id", "table_number")
    items = merge_groups(tables["menu_items"], "item_id", "name")
    orders = tables["orders"].groupBy("table_id").agg(F.count(F.lit(1)).alias("moved"))
    lines = tables["order_items"].groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    stay = merged_lines(tables["order_items"].select(*LINE_KEY, "received_at"), items)
    moved = stay.groupBy(F.col("former_id").alias("item_id")).agg(F.count(F.lit(1)).alias("moved"))
    count = F.coalesce("moved", F.lit(0))
    removed_seats = seats.where("table_id <> kept_id").join(orders, "table_id", "left").select(
        F.lit("dining_tables").alias("table_name"), F.col("table_id").alias("removed_id"), "kept_id", count.alias("moved"), F.lit(0).cast("bigint").alias("dropped")
    )
    removed_items = items.where("item_id <> kept_id").join(lines, "item_id", "left").join(moved, "item_id", "left").select(
        F.lit("menu_items"), F.col("item_id"), "kept_id", count, F.coalesce("lines", F.lit(0)) - count
    )
    return removed_seats.union(removed_items)


def merge_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging seating tables with the same number and menu items with
    exactly the same name removes, moves and drops."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("table_id",))
    lines = earliest_per_key(t["order_items"], LINE_KEY, "received_at", ["received_at"])
    return merge_report({"dining_tables": t["dining_tables"], "menu_items": t["menu_items"], "orders": orders, "order_items": lines})


def merge_duplicate_records_into(spark: SparkSession, data_dir: str, root: str, version: str) -> DataFrame:
    """Merge the duplicates in the tables published under ``root`` (at first, in the
    raw tables) and publish all four tables together. When nothing is left to
    merge, nothing is written. Returns the report."""
    if stored := published_paths(spark, root):
        tables = {name: spark.read.parquet(stored[name]) for name in MERGED}
    else:
        t = Tables(spark, data_dir)
        lines = earliest_per_key(t["order_items"], LINE_KEY, "received_at", ["quantity", "unit_price", "received_at"])
        tables = {
            "dining_tables": t["dining_tables"], "menu_items": t["menu_items"],
            "orders": checkpointed(current_orders(t["guest_orders"])), "order_items": checkpointed(lines),
        }
    report = checkpointed(merge_report(tables))
    if stored and report.isEmpty():
        return report
    seats = checkpointed(merge_groups(tables["dining_tables"], "table_id", "table_number"))
    items = checkpointed(merge_groups(tables["menu_items"], "item_id", "name"))
    orders = tables["orders"].join(seats, "table_id", "left").withColumn("table_id", F.coalesce("kept_id", "table_id"))
    lines = tables["order_items"]
    merged = merged_lines(lines, items).select(*lines.columns)
    publish_together(
        spark,
        root,
        {
            "dining_tables": tables["dining_tables"].join(seats.where("table_id <> kept_id"), "table_id", "left_anti"),
            "menu_items": tables["menu_items"].join(items.where("item_id <> kept_id"), "item_id", "left_anti"),
            "orders": orders.select(*tables["orders"].columns),
            "order_items": lines.join(items, "item_id", "left_anti").select(*lines.columns).unionByName(merged),
        },
        version,
    )
    return report


MERGE_DUPLICATE_RECORDS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
l AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY received_at) = 1),
t AS (SELECT table_id, MIN(table_id) OVER (PARTITION BY table_number) AS kept_id FROM dining_tables),
m AS (SELECT item_id, MIN(item_id) OVER (PARTITION BY name) AS kept_id FROM menu_items),
s AS (SELECT l.item_id, row_number() OVER (PARTITION BY order_id, kept_id ORDER BY received_at, l.item_id) = 1 AS stays FROM l JOIN m USING (item_id))
SELECT 'dining_tables' AS table_name, table_id AS removed_id, kept_id,
       (SELECT COUNT(*) FROM cur WHERE cur.table_id = t.table_id) AS moved, CAST(0 AS BIGINT) AS dropped
FROM t WHERE table_id <> kept_id
UNION ALL
SELECT 'menu_items', item_id, kept_id, (SELECT COUNT(*) FROM s WHERE s.item_id = m.item_id AND stays),
       (SELECT COUNT(*) FROM s WHERE s.item_id = m.item_id AND NOT stays)
FROM m WHERE item_id <> kept_id
"""
