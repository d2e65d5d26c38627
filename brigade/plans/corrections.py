"""Bulk corrections of the nightly run, and deletes that follow relations.

Each correction returns the rows it affects (or the next table state) as a
DataFrame; nothing is updated in place. Writes go to new locations through
``write_table`` / ``publish_together``. Deletes follow the model's relations:
cascade relations pull dependants into the delete, restrict relations block
it, and the blockers are checked for every relation before anything is
removed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.columns import line_amount, line_total
from brigade.model import RELATIONS, Relation, row_key_columns
from brigade.operators.feed import ORDER_STATE_COLUMNS, current_orders, distinct_line_keys, lines_by_order
from brigade.operators.updates import update_where
from brigade.plans.common import CURRENT_ORDERS_CTE, FIRST_LINES_CTE, HOUSE_ITEM, Tables
from brigade.session import checkpointed
from brigade.sources.sinks import publish_together, write_table


class AmbiguousItem(ValueError):
    """More than one menu item carries the requested name."""


# ------------------------------------------------------------------ adding an item to pending orders


def _item_by_name(menu_items: DataFrame, name: str):
    """The (item_id, price) of the one item with exactly this name, or None.

    One aggregated row comes back to the driver: the number of matches and
    the matching item."""
    found = (
        menu_items.where(F.col("name") == name)
        .agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("item_id", "price"), F.col("item_id")).alias("item"))
        .first()
    )
    if found.n > 1:
        raise AmbiguousItem(f"several menu items are named {name!r}")
    return found.item if found.n == 1 else None


LINE_SCHEMA = "order_id bigint, item_id bigint, quantity int, unit_price decimal(10,2), line_total decimal(10,2)"


def build_add_item(guest_orders: DataFrame, lines: DataFrame, menu_items: DataFrame, item_name: str, quantity: int = 2) -> DataFrame:
    """New lines: ``quantity`` of the named item at its current price for
    every current order with status exactly 'Pending' that lacks it."""
    item = _item_by_name(menu_items, item_name)
    spark = guest_orders.sparkSession
    if item is None:
        return spark.createDataFrame([], LINE_SCHEMA)
    pending = current_orders(guest_orders, columns=("status",)).where(F.col("status") == "Pending")
    holding = lines.where(F.col("item_id") == F.lit(item.item_id)).select("order_id")
    new = pending.join(holding, "order_id", "left_anti")
    price = F.lit(item.price).cast("decimal(10,2)")
    return new.select(
        "order_id",
        F.lit(item.item_id).cast("bigint").alias("item_id"),
        F.lit(quantity).cast("int").alias("quantity"),
        price.alias("unit_price"),
        line_total(F.lit(quantity), price).alias("line_total"),
    )


def add_flatbread_to_pending(spark: SparkSession, data_dir: str, item_name: str = HOUSE_ITEM) -> DataFrame:
    """Lines adding two of the house item at its current price to every
    pending order that does not hold it yet."""
    t = Tables(spark, data_dir)
    return build_add_item(t["guest_orders"], t["order_items"], t["menu_items"], item_name)


def add_item_into(spark: SparkSession, data_dir: str, line_table: str, item_name: str = HOUSE_ITEM) -> int:
    """Append the new lines to the line table at ``line_table``; a second run
    finds the item on those orders and adds nothing. Returns rows added."""
    t = Tables(spark, data_dir)
    lines = spark.read.parquet(line_table)
    new = checkpointed(build_add_item(t["guest_orders"], lines, t["menu_items"], item_name))
    added = new.count()
    if added:
        entered = new.withColumn("received_at", F.localtimestamp())  # reports read lines by when they were entered
        write_table(entered.select(*lines.columns), line_table, mode="append")
    return added


ADD_FLATBREAD_TO_PENDING_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
item AS (SELECT item_id, price FROM menu_items WHERE name = 'House Flatbread')
SELECT c.order_id, i.item_id, CAST(2 AS INTEGER) AS quantity, i.price AS unit_price,
       CAST(2 * i.price AS DECIMAL(10,2)) AS line_total
FROM cur c CROSS JOIN item i
WHERE c.status = 'Pending'
  AND NOT EXISTS (SELECT 1 FROM order_items o WHERE o.order_id = c.order_id AND o.item_id = i.item_id)
"""


# ------------------------------------------------------------------ menu flag


def build_mark_unavailable(menu_items: DataFrame, name: str) -> DataFrame:
    """The menu with ``is_available`` set to false on items of exactly this
    name, and ``matched`` flagging the rows the update matched."""
    return update_where(menu_items, F.col("name") == F.lit(name), {"is_available": False}, matched="matched")


def mark_item_unavailable(spark: SparkSession, data_dir: str, name: str = HOUSE_ITEM) -> DataFrame:
    """Menu rows with items of exactly this name flagged unavailable; every
    other row and column unchanged."""
    menu = build_mark_unavailable(Tables(spark, data_dir)["menu_items"], name)
    return menu.select("item_id", "name", "is_available", "matched")


def mark_item_unavailable_into(spark: SparkSession, data_dir: str, target: str, name: str = HOUSE_ITEM) -> None:
    """Write the corrected menu to ``target``; ``write_table`` refuses a
    target that the menu is read from."""
    menu = build_mark_unavailable(Tables(spark, data_dir)["menu_items"], name).drop("matched")
    write_table(menu, target)


MARK_ITEM_UNAVAILABLE_SQL = """
SELECT item_id, name, CASE WHEN name = 'House Flatbread' THEN false ELSE is_available END AS is_available,
       COALESCE(name = 'House Flatbread', false) AS matched
FROM menu_items
"""


# ------------------------------------------------------------------ totals


def build_recompute_totals(
    guest_orders: DataFrame, order_items: DataFrame, columns: Sequence[str] = ("status", "total_amount")
) -> DataFrame:
    """Current orders with unpaid totals reset to the exact sum of their lines
    (0.00 when none) and the total they had as ``old_total``; a sum too large for
    the column is an error. Paid orders and orders with NULL status keep theirs.
    ``columns`` are the order columns to return."""
    return recomputed_totals(current_orders(guest_orders, columns=columns), lines_by_order(order_items))


def recomputed_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The same over orders and lines that hold one row per key already."""
    sums = lines.groupBy("order_id").agg(F.sum(line_amount()).alias("_sum"))
    unpaid = F.col("status").isNotNull() & (F.col("status") != "Paid")
    total = F.when(unpaid, F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(10,2)")).otherwise(F.col("total_amount"))
    return orders.join(sums, "order_id", "left").withColumns({"old_total": F.col("total_amount"), "total_amount": total}).drop("_sum")


def recompute_unpaid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order with its stored total and the total after resetting
    unpaid orders to the exact sum of their lines (0.00 without lines)."""
    t = Tables(spark, data_dir)
    return build_recompute_totals(t["guest_orders"], t["order_items"]).select("order_id", "status", "old_total", "total_amount")


def recompute_unpaid_totals_into(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the current orders with their recomputed totals to ``target``."""
    t = Tables(spark, data_dir)
    write_table(build_recompute_totals(t["guest_orders"], t["order_items"], ORDER_STATE_COLUMNS).drop("old_total"), target)


RECOMPUTE_UNPAID_TOTALS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {FIRST_LINES_CTE},
sums AS (SELECT order_id, SUM(line_amount) AS s FROM lines GROUP BY order_id)
SELECT c.order_id, c.status, c.total_amount AS old_total,
       CASE WHEN c.status IS NOT NULL AND c.status <> 'Paid' THEN CAST(COALESCE(s.s, 0) AS DECIMAL(10,2))
            ELSE c.total_amount END AS total_amount
FROM cur c LEFT JOIN sums s USING (order_id)
"""


# ------------------------------------------------------------------ purge


def build_purge_cancelled(guest_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rows deleted by removing orders whose current status is exactly
    'Cancelled': the orders and their distinct lines."""
    return cancelled_rows(current_orders(guest_orders, columns=("status",)), order_items)


def cancelled_rows(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """The same over orders that hold one row per order already. Only the lines
    of cancelled orders are told apart, not the whole line table."""
    cancelled = orders.where(F.col("status") == "Cancelled").select("order_id")
    lines = distinct_line_keys(order_items.join(cancelled, "order_id", "left_semi"))
    return cancelled.select(
        F.lit("orders").alias("table_name"), "order_id", F.lit(None).cast("bigint").alias("item_id")
    ).unionByName(lines.select(F.lit("order_items").alias("table_name"), "order_id", "item_id"))


def purge_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row removed by deleting cancelled orders with their lines."""
    t = Tables(spark, data_dir)
    return build_purge_cancelled(t["guest_orders"], t["order_items"])


def purge_cancelled_orders_into(spark: SparkSession, data_dir: str, root: str, version: str) -> dict[str, str]:
    """Write the order and line tables without the deleted rows as one
    version under ``root``: both tables or neither become visible."""
    t = Tables(spark, data_dir)
    deleted = checkpointed(build_purge_cancelled(t["guest_orders"], t["order_items"]))
    gone = deleted.where(F.col("table_name") == "orders").select("order_id")
    orders = current_orders(t["guest_orders"]).join(gone, "order_id", "left_anti")
    lines = t["order_items"].join(gone, "order_id", "left_anti")
    return publish_together(spark, root, {"orders": orders, "order_items": lines}, version)


PURGE_CANCELLED_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
gone AS (SELECT order_id FROM cur WHERE status = 'Cancelled')
SELECT 'orders' AS table_name, order_id, CAST(NULL AS BIGINT) AS item_id FROM gone
UNION ALL
SELECT DISTINCT 'order_items', o.order_id, o.item_id FROM order_items o JOIN gone g USING (order_id)
"""


# ------------------------------------------------------------------ restrict checks


def build_offboard(staff: DataFrame, shifts: DataFrame, guest_orders: DataFrame, role: str) -> DataFrame:
    leaving = staff.where(F.col("role") == F.lit(role)).select("staff_id")
    shift_counts = shifts.groupBy("staff_id").agg(F.count(F.lit(1)).alias("shifts_deleted"))
    order_counts = current_orders(guest_orders, columns=("staff_id",)).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("blocking_orders")
    )
    report = (
        leaving.join(shift_counts, "staff_id", "left")
        .join(order_counts, "staff_id", "left")
        .select(
            "staff_id",
            F.coalesce("shifts_deleted", F.lit(0)).cast("bigint").alias("shifts_deleted"),
            F.coalesce("blocking_orders", F.lit(0)).cast("bigint").alias("blocking_orders"),
        )
    )
    return report.withColumn("deleted", ~report.where(F.col("blocking_orders") > 0).exists())


def offboard_staff(spark: SparkSession, data_dir: str, role: str = "Dishwasher") -> DataFrame:
    """Per employee of the role: shifts that would go with them, current
    orders that block the delete, and whether the delete goes ahead."""
    t = Tables(spark, data_dir)
    return build_offboard(t["staff"], t["shifts"], t["guest_orders"], role)


def offboard_staff_into(spark: SparkSession, data_dir: str, root: str, version: str, role: str = "Dishwasher") -> bool:
    """When nothing blocks, publish staff and shifts without the removed rows."""
    t = Tables(spark, data_dir)
    report = checkpointed(build_offboard(t["staff"], t["shifts"], t["guest_orders"], role))
    if not report.where(~F.col("deleted")).isEmpty():
        return False
    gone = report.select("staff_id")
    publish_together(
        spark,
        root,
        {"staff": t["staff"].join(gone, "staff_id", "left_anti"), "shifts": t["shifts"].join(gone, "staff_id", "left_anti")},
        version,
    )
    return True


OFFBOARD_STAFF_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
r AS (SELECT s.staff_id,
             (SELECT COUNT(*) FROM shifts h WHERE h.staff_id = s.staff_id) AS shifts_deleted,
             (SELECT COUNT(*) FROM cur c WHERE c.staff_id = s.staff_id) AS blocking_orders
      FROM staff s WHERE s.role = 'Dishwasher')
SELECT staff_id, CAST(shifts_deleted AS BIGINT) AS shifts_deleted, CAST(blocking_orders AS BIGINT) AS blocking_orders,
       (SELECT COUNT(*) FROM r WHERE blocking_orders > 0) = 0 AS deleted
FROM r
"""


def retire_unavailable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that block deleting the menu items marked unavailable."""
    t = Tables(spark, data_dir)
    retiring = t["menu_items"].where(F.col("is_available") == F.lit(False)).select("item_id")
    return distinct_line_keys(t["order_items"]).join(retiring, "item_id", "left_semi").select("item_id", "order_id")


def retire_unavailable_items_into(spark: SparkSession, data_dir: str, target: str) -> bool:
    """Write the menu without the items marked unavailable, unless an order
    line still names one of them. Returns whether it was written."""
    if not retire_unavailable_items(spark, data_dir).isEmpty():
        return False
    menu = Tables(spark, data_dir)["menu_items"]
    write_table(menu.where(F.coalesce("is_available", F.lit(True))), target)
    return True


RETIRE_UNAVAILABLE_ITEMS_SQL = """
SELECT DISTINCT o.item_id, o.order_id FROM order_items o
WHERE o.item_id IN (SELECT item_id FROM menu_items WHERE is_available = false)
"""


def delete_blocked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that block deleting the out-of-service seating tables."""
    t = Tables(spark, data_dir)
    closing = t["dining_tables"].where(F.col("status") == "Out of Service").select("table_id")
    return current_orders(t["guest_orders"], columns=("table_id",)).join(closing, "table_id", "left_semi").select(
        "table_id", "order_id"
    )


DELETE_BLOCKED_TABLES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT table_id, order_id FROM cur
WHERE table_id IN (SELECT table_id FROM dining_tables WHERE status = 'Out of Service')
"""


# ------------------------------------------------------------------ generic cascading delete


def plan_delete(
    tables: Mapping[str, DataFrame], table: str, predicate: Column, relations: Sequence[Relation] = RELATIONS
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Rows a delete removes and rows that block it.

    Starting from the rows of ``table`` that match ``predicate`` (TRUE only;
    NULL keeps the row), cascade relations add every dependant row, level by
    level. For each restrict relation, child rows that reference a removed
    parent and are not removed themselves block the delete. Orders count once,
    in their current state, however many changes the feed holds. Returns
    ``(deleted rows per table, blocking rows per restrict relation)``.
    """
    if "guest_orders" in tables:
        feed = tables["guest_orders"]
        orders = current_orders(feed, columns=[c for c in feed.columns if c != "order_id"]).select(*feed.columns)
        tables = {**tables, "guest_orders": orders}
    deleted: dict[str, DataFrame] = {table: tables[table].where(F.coalesce(predicate, F.lit(False)))}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for rel in relations:
            if rel.parent != parent or rel.on_delete != "cascade" or rel.child not in tables:
                continue
            keys = deleted[parent].select(F.col(rel.parent_column).alias(rel.column)).distinct()
            hit = tables[rel.child].join(keys, rel.column, "left_semi")
            deleted[rel.child] = deleted[rel.child].unionByName(hit).distinct() if rel.child in deleted else hit
            frontier.append(rel.child)
    blockers: dict[str, DataFrame] = {}
    for rel in relations:
        if rel.on_delete != "restrict" or rel.parent not in deleted or rel.child not in tables:
            continue
        keys = deleted[rel.parent].select(F.col(rel.parent_column).alias(rel.column)).distinct()
        blocking = tables[rel.child].join(keys, rel.column, "left_semi")
        if rel.child in deleted:
            blocking = blocking.exceptAll(deleted[rel.child])
        blockers[rel.name] = blocking
    return deleted, blockers


def delete_summary(deleted: Mapping[str, DataFrame], blockers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table deleted from and per blocking relation, with counts
    and the overall decision ``allowed``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("relation"), F.lit("delete").alias("effect"), "rows"
        )
        for name, df in deleted.items()
    ] + [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(rel.split(".")[0]).alias("table_name"), F.lit(rel).alias("relation"), F.lit("blocks").alias("effect"), "rows"
        )
        for rel, df in blockers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("allowed", ~out.where((F.col("effect") == "blocks") & (F.col("rows") > 0)).exists())


def apply_delete(tables: Mapping[str, DataFrame], deleted: Mapping[str, DataFrame], blockers: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The next state of every affected table, after checking all blockers
    (an action on each). A deleted order goes with all its changes. Raises when
    any restrict relation blocks."""
    for rel, df in blockers.items():
        if not df.isEmpty():
            raise ValueError(f"delete blocked by {rel}")
    out = dict(tables)
    for name, rows in deleted.items():
        key = list(row_key_columns(name))
        out[name] = tables[name].join(rows.select(*key).distinct(), key, "left_anti")
    return out


CLOSURE_TABLES = ("staff", "shifts", "guest_orders", "order_items", "dining_tables", "menu_items", "categories")


def cascade_delete_closure(spark: SparkSession, data_dir: str, table: str = "staff", predicate: str = "role = 'Dishwasher'") -> DataFrame:
    """What deleting the rows of ``table`` matching ``predicate`` would do:
    rows removed per table along cascade relations, rows blocking per
    restrict relation, and whether the delete is allowed."""
    t = Tables(spark, data_dir)
    tables = t.subset(*CLOSURE_TABLES)
    deleted, blockers = plan_delete(tables, table, F.expr(predicate))
    return delete_summary(deleted, blockers)


# ------------------------------------------------------------------ impact


def correction_impact(spark: SparkSession, data_dir: str, item_name: str = HOUSE_ITEM) -> DataFrame:
    """Rows each bulk correction of the nightly run matches, before it runs."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("status",))

    def count(step: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows_matched")).select(F.lit(step).alias("step"), "rows_matched")

    cancelled = cur.where(F.col("status") == "Cancelled")
    steps = [
        count("add_flatbread", build_add_item(t["guest_orders"], t["order_items"], t["menu_items"], item_name)),
        count("mark_unavailable", t["menu_items"].where(F.col("name") == F.lit(item_name))),
        count("recompute_totals", cur.where(F.col("status").isNotNull() & (F.col("status") != "Paid"))),
        count("purge_orders", cancelled),
        count("purge_lines", distinct_line_keys(t["order_items"]).join(cancelled.select("order_id"), "order_id", "left_semi")),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


CORRECTION_IMPACT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
item AS (SELECT item_id FROM menu_items WHERE name = 'House Flatbread'),
gone AS (SELECT order_id FROM cur WHERE status = 'Cancelled')
SELECT 'add_flatbread' AS step, (SELECT COUNT(*) FROM cur c, item i WHERE c.status = 'Pending'
   AND NOT EXISTS (SELECT 1 FROM order_items o WHERE o.order_id = c.order_id AND o.item_id = i.item_id)) AS rows_matched
UNION ALL SELECT 'mark_unavailable', (SELECT COUNT(*) FROM menu_items WHERE name = 'House Flatbread')
UNION ALL SELECT 'recompute_totals', (SELECT COUNT(*) FROM cur WHERE status IS NOT NULL AND status <> 'Paid')
UNION ALL SELECT 'purge_orders', (SELECT COUNT(*) FROM gone)
UNION ALL SELECT 'purge_lines', (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, item_id FROM order_items WHERE order_id IN (SELECT order_id FROM gone)))
"""


CASCADE_DELETE_CLOSURE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (SELECT staff_id FROM staff WHERE role = 'Dishwasher'),
r AS (
  SELECT 'staff' AS table_name, CAST(NULL AS VARCHAR) AS relation, 'delete' AS effect, COUNT(*) AS rows
  FROM staff WHERE role = 'Dishwasher'
  UNION ALL
  SELECT 'shifts', NULL, 'delete', COUNT(*) FROM shifts WHERE staff_id IN (SELECT staff_id FROM d)
  UNION ALL
  SELECT 'guest_orders', 'guest_orders.staff_id', 'blocks', COUNT(*) FROM cur WHERE staff_id IN (SELECT staff_id FROM d))
SELECT *, (SELECT COUNT(*) FROM r WHERE effect = 'blocks' AND rows > 0) = 0 AS allowed FROM r
"""
