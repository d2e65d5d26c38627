"""Sales reports over current orders and their lines.

Every report starts from the same two derived inputs: the current state of
each order (its newest change) and the first entry of each order line. Both
are hash aggregations keyed by order id; the line input is clustered on
``order_id`` before it is reduced, so the reduction and the join to orders
share one shuffle of the line table. Dimension tables (seating, staff, menu,
categories) are joined by key; Spark broadcasts them while their estimated
size is under the session's threshold and shuffles them beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.columns import full_name, in_quarter_of, line_amount, quarter_bounds
from brigade.operators.feed import current_orders, first_lines, lines_by_order
from brigade.operators.sequences import gap_bucket, label_bucket_sessions
from brigade.plans.common import CURRENT_ORDERS_CTE, FIRST_LINES_CTE, REPORT_AS_OF, Tables

MONEY_SUM = "decimal(20,2)"


def zero_money():
    """0.00 as money, the value of an empty exact sum."""
    return F.lit(0).cast("decimal(10,2)")


def paid_orders(guest_orders: DataFrame, columns=("ordered_at", "total_amount", "staff_id", "table_id")) -> DataFrame:
    """Current orders whose status is exactly 'Paid' and whose time is known."""
    cur = current_orders(guest_orders, columns=[*columns, "status"])
    return cur.where((F.col("status") == "Paid") & F.col("ordered_at").isNotNull()).drop("status")


# ------------------------------------------------------------------ flagship


def build_quarter_sales_detail(
    orders: DataFrame,
    lines: DataFrame,
    dining_tables: DataFrame,
    staff: DataFrame,
    menu_items: DataFrame,
    categories: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Every line of the orders placed in the calendar quarter of ``as_of``,
    plus one row for each such order without lines.

    ``orders`` holds one current row per order (order_id, table_id,
    staff_id, ordered_at). The quarter test is a half-open timestamp range,
    which reaches the Parquet scan when orders are read from storage. Every
    lookup is a left join on a unique key, so no order or line is dropped or
    multiplied.
    """
    in_quarter = orders.where(in_quarter_of("ordered_at", as_of))
    seats = dining_tables.select("table_id", "table_number")
    people = staff.select("staff_id", full_name().alias("staff_name"))
    items = menu_items.select("item_id", F.col("name").alias("item_name"), "category_id").join(
        categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left"
    )
    detail = (
        in_quarter.join(seats, "table_id", "left")
        .join(people, "staff_id", "left")
        .join(lines.select("order_id", "item_id", "quantity", "line_total"), "order_id", "left")
        .join(items, "item_id", "left")
    )
    return detail.select(
        "order_id",
        "ordered_at",
        F.quarter("ordered_at").alias("quarter"),
        "table_number",
        "staff_name",
        "item_name",
        "category_name",
        "quantity",
        "line_total",
    )


def quarter_sales_detail(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Flagship report over the raw order feed: current orders of the quarter
    of ``as_of`` with their lines, seating, staff, items and categories."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("table_id", "staff_id", "ordered_at"))
    return build_quarter_sales_detail(
        orders, lines_by_order(t["order_items"]), t["dining_tables"], t["staff"], t["menu_items"], t["categories"], as_of
    )


def quarter_sales_detail_published(
    spark: SparkSession, published_orders: str, data_dir: str, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """The flagship report over a current-order table published by quarter
    (see ``publish_current_orders``): the quarter_start partition filter
    makes the scan read only the files of the quarter."""
    t = Tables(spark, data_dir)
    lo, _ = quarter_bounds(as_of)
    orders = (
        spark.read.parquet(published_orders)
        .where(F.col("quarter_start") == F.lit(lo.date()))
        .select("order_id", "table_id", "staff_id", "ordered_at")
    )
    return build_quarter_sales_detail(
        orders, lines_by_order(t["order_items"]), t["dining_tables"], t["staff"], t["menu_items"], t["categories"], as_of
    )


def _quarter_sql_bounds(as_of: dt.date) -> tuple[str, str]:
    lo, hi = quarter_bounds(as_of)
    return lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S")


QUARTER_SALES_DETAIL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {FIRST_LINES_CTE}
SELECT o.order_id, o.ordered_at, CAST(quarter(o.ordered_at) AS INTEGER) AS quarter,
       t.table_number, s.first_name || ' ' || s.last_name AS staff_name,
       m.name AS item_name, c.name AS category_name, l.quantity, l.line_total
FROM cur o
LEFT JOIN dining_tables t ON o.table_id = t.table_id
LEFT JOIN staff s ON o.staff_id = s.staff_id
LEFT JOIN lines l ON l.order_id = o.order_id
LEFT JOIN menu_items m ON l.item_id = m.item_id
LEFT JOIN categories c ON m.category_id = c.category_id
WHERE o.ordered_at >= TIMESTAMP '{_quarter_sql_bounds(REPORT_AS_OF)[0]}'
  AND o.ordered_at < TIMESTAMP '{_quarter_sql_bounds(REPORT_AS_OF)[1]}'
"""


# ------------------------------------------------------------------ totals


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: number of lines and exact sum of the non-NULL line totals."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_amount()).cast(MONEY_SUM).alias("line_sum")
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose stored total differs from the exact sum of their
    lines (0.00 for an order without priced lines); a NULL total differs."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("status", "total_amount"))
    return build_reconcile_totals(cur, lines_by_order(t["order_items"]))


def build_reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders (one current row each, with status and total_amount) whose
    stored total differs from the exact sum of their lines' totals."""
    sums = order_line_totals(lines)
    joined = orders.join(sums, "order_id", "left")
    computed = F.coalesce(F.col("line_sum"), zero_money())
    return joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != computed)).select(
        "order_id",
        "status",
        F.col("total_amount").alias("stored_total"),
        "line_sum",
        (F.col("total_amount") - computed).cast("decimal(21,2)").alias("gap"),
    )


RECONCILE_TOTALS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {FIRST_LINES_CTE},
sums AS (SELECT order_id, CAST(SUM(line_amount) AS DECIMAL(20,2)) AS line_sum FROM lines GROUP BY order_id)
SELECT o.order_id, o.status, o.total_amount AS stored_total, s.line_sum,
       CAST(o.total_amount - COALESCE(s.line_sum, 0) AS DECIMAL(21,2)) AS gap
FROM cur o LEFT JOIN sums s USING (order_id)
WHERE o.total_amount IS NULL OR o.total_amount <> COALESCE(s.line_sum, 0)
"""


def order_line_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines and exact line-total sum of every order of the feed."""
    t = Tables(spark, data_dir)
    orders = t["guest_orders"].select("order_id").distinct()
    sums = order_line_totals(lines_by_order(t["order_items"]))
    return orders.join(sums, "order_id", "left").select(
        "order_id", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "line_sum"
    )


ORDER_LINE_SUMS_SQL = f"""
WITH {FIRST_LINES_CTE},
sums AS (SELECT order_id, COUNT(*) AS line_count, CAST(SUM(line_amount) AS DECIMAL(20,2)) AS line_sum FROM lines GROUP BY order_id)
SELECT o.order_id, CAST(COALESCE(s.line_count, 0) AS BIGINT) AS line_count, s.line_sum
FROM (SELECT DISTINCT order_id FROM guest_orders) o LEFT JOIN sums s USING (order_id)
"""


# ------------------------------------------------------------------ paid sales


def _paid_lines(t: Tables) -> DataFrame:
    """Lines of paid orders with the order's time attached (inner join)."""
    paid = paid_orders(t["guest_orders"], columns=("ordered_at",))
    return paid.join(lines_by_order(t["order_items"]), "order_id")


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid sales per day and menu category: distinct orders, units, revenue.

    Lines are first reduced per (order, category) in the partitioning they
    already have from the order join, so the per-day aggregation combines
    map-side instead of shipping every order id to one reducer per group.
    """
    t = Tables(spark, data_dir)
    lines = _paid_lines(t).join(t["menu_items"].select("item_id", "category_id"), "item_id", "left")
    per_order = lines.groupBy("order_id", F.to_date("ordered_at").alias("sale_date"), "category_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_amount").alias("revenue")
    )
    return per_order.groupBy("sale_date", "category_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY_SUM).alias("revenue"),
    )


PAID_CTE = """
paid AS (SELECT order_id, ordered_at, total_amount, staff_id, table_id FROM cur
         WHERE status = 'Paid' AND ordered_at IS NOT NULL)"""

DAILY_SALES_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {FIRST_LINES_CTE}, {PAID_CTE}
SELECT CAST(p.ordered_at AS DATE) AS sale_date, m.category_id,
       COUNT(DISTINCT p.order_id) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.line_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM paid p JOIN lines l USING (order_id) LEFT JOIN menu_items m ON l.item_id = m.item_id
GROUP BY 1, 2
"""


def quarterly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per calendar quarter and category name, with each
    category's share of its quarter. The share divides within one quarter's
    handful of aggregated rows.

    Lines are summed per item before they meet the menu, so a menu too large to
    broadcast is joined to one row per item and quarter, not to every line."""
    t = Tables(spark, data_dir)
    names = t["menu_items"].select("item_id", "category_id").join(
        t["categories"].select("category_id", F.col("name").alias("category_name")), "category_id", "left"
    )
    per_item = _paid_lines(t).groupBy(
        F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter"), "item_id"
    ).agg(F.sum("line_amount").alias("amount"))
    agg = per_item.join(names, "item_id", "left").groupBy("year", "quarter", "category_name").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("year", "quarter"))
    return agg.withColumn(
        "share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    )


QUARTERLY_CATEGORY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {FIRST_LINES_CTE}, {PAID_CTE},
agg AS (
  SELECT CAST(year(p.ordered_at) AS INTEGER) AS year, CAST(quarter(p.ordered_at) AS INTEGER) AS quarter,
         c.name AS category_name, CAST(COALESCE(SUM(l.line_amount), 0) AS DECIMAL(20,2)) AS revenue
  FROM paid p JOIN lines l USING (order_id)
  LEFT JOIN menu_items m ON l.item_id = m.item_id
  LEFT JOIN categories c ON m.category_id = c.category_id
  GROUP BY 1, 2, 3)
SELECT year, quarter, category_name, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year, quarter) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY year, quarter) AS DOUBLE) END AS share
FROM agg
"""


def staff_sales_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top staff per calendar quarter by the stored totals of their paid orders.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so each task forwards at most ``top`` rows per quarter."""
    t = Tables(spark, data_dir)
    paid = paid_orders(t["guest_orders"], columns=("ordered_at", "total_amount", "staff_id"))
    agg = paid.groupBy(F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter"), "staff_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.col("revenue").desc_nulls_last(), F.col("staff_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    people = t["staff"].select("staff_id", full_name().alias("staff_name"))
    return ranked.join(people, "staff_id", "left").select(
        "year", "quarter", "rank", "staff_id", "staff_name", "paid_orders", "revenue"
    )


STAFF_SALES_RANKING_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {PAID_CTE},
agg AS (
  SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(quarter(ordered_at) AS INTEGER) AS quarter, staff_id,
         COUNT(*) AS paid_orders, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM paid GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY revenue DESC NULLS LAST, staff_id) AS INTEGER) AS rank
  FROM agg)
SELECT r.year, r.quarter, r.rank, r.staff_id, s.first_name || ' ' || s.last_name AS staff_name, r.paid_orders, r.revenue
FROM ranked r LEFT JOIN staff s USING (staff_id)
WHERE r.rank <= 10
"""


def top_menu_items(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The best-selling menu items per calendar quarter by units on paid orders."""
    t = Tables(spark, data_dir)
    lines = _paid_lines(t)
    agg = lines.groupBy(F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter"), "item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("line_amount").cast(MONEY_SUM).alias("revenue")
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.col("units").desc_nulls_last(), F.col("item_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(t["menu_items"].select("item_id", "name"), "item_id", "left").select(
        "year", "quarter", "rank", "item_id", "name", "units", "revenue"
    )


TOP_MENU_ITEMS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {FIRST_LINES_CTE}, {PAID_CTE},
agg AS (
  SELECT CAST(year(p.ordered_at) AS INTEGER) AS year, CAST(quarter(p.ordered_at) AS INTEGER) AS quarter, l.item_id,
         CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.line_amount) AS DECIMAL(20,2)) AS revenue
  FROM paid p JOIN lines l USING (order_id) GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY units DESC NULLS LAST, item_id) AS INTEGER) AS rank
  FROM agg)
SELECT r.year, r.quarter, r.rank, r.item_id, m.name, r.units, r.revenue
FROM ranked r LEFT JOIN menu_items m USING (item_id)
WHERE r.rank <= 20
"""


def table_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and paid revenue per seating table and month, with revenue per seat."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("table_id", "ordered_at", "status", "total_amount")).where(
        F.col("ordered_at").isNotNull()
    )
    agg = cur.groupBy("table_id", F.trunc(F.to_date("ordered_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("status") == "Paid", F.col("total_amount"))), zero_money())
        .cast(MONEY_SUM)
        .alias("paid_revenue"),
    )
    out = agg.join(t["dining_tables"].select("table_id", "capacity"), "table_id", "left")
    return out.withColumn(
        "revenue_per_seat",
        F.when(F.col("capacity") > 0, F.col("paid_revenue").cast("double") / F.col("capacity").cast("double")),
    )


TABLE_UTILIZATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
agg AS (
  SELECT table_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, COUNT(*) AS orders,
         CAST(COALESCE(SUM(CASE WHEN status = 'Paid' THEN total_amount END), 0) AS DECIMAL(20,2)) AS paid_revenue
  FROM cur WHERE ordered_at IS NOT NULL GROUP BY 1, 2)
SELECT a.table_id, a.month, a.orders, a.paid_revenue, d.capacity,
       CASE WHEN d.capacity > 0 THEN CAST(a.paid_revenue AS DOUBLE) / d.capacity END AS revenue_per_seat
FROM agg a LEFT JOIN dining_tables d USING (table_id)
"""


def hourly_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday (1 = Monday) and hour of day, with the number of
    distinct dates and the average per date. Distinct dates are counted from
    a per-(weekday, hour, date) pre-aggregation."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("ordered_at",)).where(F.col("ordered_at").isNotNull())
    per_day = cur.groupBy(
        (F.weekday("ordered_at") + 1).alias("weekday"), F.hour("ordered_at").alias("hour"), F.to_date("ordered_at").alias("d")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count(F.lit(1)).alias("days")
    ).withColumn("avg_per_day", F.col("orders").cast("double") / F.col("days").cast("double"))


HOURLY_ORDER_LOAD_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(isodow(ordered_at) AS INTEGER) AS weekday, CAST(hour(ordered_at) AS INTEGER) AS hour,
       COUNT(*) AS orders, COUNT(DISTINCT CAST(ordered_at AS DATE)) AS days,
       COUNT(*) / COUNT(DISTINCT CAST(ordered_at AS DATE)) AS avg_per_day
FROM cur WHERE ordered_at IS NOT NULL GROUP BY 1, 2
"""


def _paid_per_day(t: Tables) -> DataFrame:
    paid = paid_orders(t["guest_orders"], columns=("ordered_at", "total_amount"))
    return paid.groupBy(F.to_date("ordered_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per day with the running total since the start of its
    calendar quarter (a window over at most 92 daily rows per quarter)."""
    daily = _paid_per_day(Tables(spark, data_dir))
    w = (
        Window.partitionBy(F.year("sale_date"), F.quarter("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select("sale_date", "revenue", F.sum("revenue").over(w).cast("decimal(30,2)").alias("quarter_to_date"))


REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {PAID_CTE},
daily AS (SELECT CAST(ordered_at AS DATE) AS sale_date, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM paid GROUP BY 1)
SELECT sale_date, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year(sale_date), quarter(sale_date) ORDER BY sale_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS quarter_to_date
FROM daily
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue and orders at day, month, quarter, year and grand-total
    level in one result. Orders are reduced to days first; the rollup then
    works on one row per day."""
    daily = _paid_per_day(Tables(spark, data_dir)).select(
        F.year("sale_date").alias("year"),
        F.quarter("sale_date").alias("quarter"),
        F.month("sale_date").alias("month"),
        "sale_date",
        "orders",
        "revenue",
    )
    rolled = daily.rollup("year", "quarter", "month", "sale_date").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "day")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 3, "quarter")
        .when(F.col("_gid") == 7, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "sale_date", "orders", "revenue")


SALES_ROLLUP_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {PAID_CTE},
d AS (SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(quarter(ordered_at) AS INTEGER) AS quarter,
             CAST(month(ordered_at) AS INTEGER) AS month, CAST(ordered_at AS DATE) AS sale_date, total_amount FROM paid)
SELECT CASE grouping(year, quarter, month, sale_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month, sale_date, COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM d GROUP BY ROLLUP (year, quarter, month, sale_date)
"""


# ------------------------------------------------------------------ order mix and staff


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per calendar quarter and status exactly as written."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("ordered_at", "status"))
    agg = cur.groupBy(F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return agg.withColumn("valid", F.col("status").isin("Pending", "Served", "Paid", "Cancelled"))


ORDER_STATUS_MIX_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(quarter(ordered_at) AS INTEGER) AS quarter, status,
       COUNT(*) AS orders, status IN ('Pending', 'Served', 'Paid', 'Cancelled') AS valid
FROM cur GROUP BY 1, 2, 3
"""


def cancellation_rate_by_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each employee's current orders whose status is exactly 'Cancelled'."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("staff_id", "status"))
    return cur.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "Cancelled").alias("cancelled")
    ).withColumn("rate", F.col("cancelled").cast("double") / F.col("orders").cast("double"))


CANCELLATION_RATE_BY_STAFF_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT staff_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       CAST(COUNT(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE) / COUNT(*) AS rate
FROM cur GROUP BY staff_id
"""


def staff_without_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with no recorded shift, with the current orders they took."""
    t = Tables(spark, data_dir)
    idle = t["staff"].select("staff_id").join(t["shifts"].select("staff_id").distinct(), "staff_id", "left_anti")
    taken = current_orders(t["guest_orders"], columns=("staff_id",)).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return idle.join(taken, "staff_id", "left").select("staff_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


STAFF_WITHOUT_SHIFTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT s.staff_id, CAST((SELECT COUNT(*) FROM cur WHERE cur.staff_id = s.staff_id) AS BIGINT) AS orders
FROM staff s WHERE NOT EXISTS (SELECT 1 FROM shifts h WHERE h.staff_id = s.staff_id)
"""


def table_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seating tables that share a table number, with the current orders each holds."""
    t = Tables(spark, data_dir)
    tables = t["dining_tables"].select("table_id", "table_number")
    shared = (
        tables.groupBy("table_number").agg(F.count(F.lit(1)).alias("rows_with_number")).where(F.col("rows_with_number") > 1)
    )
    conflicted = tables.join(shared, "table_number")
    held = current_orders(t["guest_orders"], columns=("table_id",)).groupBy("table_id").agg(F.count(F.lit(1)).alias("orders"))
    return conflicted.join(held, "table_id", "left").select(
        "table_id", "table_number", "rows_with_number", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


TABLE_NUMBER_CONFLICTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
shared AS (SELECT table_number, COUNT(*) AS rows_with_number FROM dining_tables GROUP BY 1 HAVING COUNT(*) > 1),
held AS (SELECT table_id, COUNT(*) AS orders FROM cur GROUP BY 1)
SELECT d.table_id, d.table_number, s.rows_with_number, CAST(COALESCE(h.orders, 0) AS BIGINT) AS orders
FROM dining_tables d JOIN shared s USING (table_number) LEFT JOIN held h USING (table_id)
"""


def table_seatings(spark: SparkSession, data_dir: str, gap_hours: float = 2.0) -> DataFrame:
    """Each table's orders grouped into seatings: an order more than the gap
    after the table's previous order starts a new seating.

    Orders are first reduced per (table, gap-wide time bucket), combined
    map-side; seatings are labelled on those summaries and summed again, so
    no task ever sorts a busy table's orders."""
    t = Tables(spark, data_dir)
    gap = int(gap_hours * 3_600_000_000)
    cur = current_orders(t["guest_orders"], columns=("table_id", "ordered_at", "status", "total_amount")).where(
        F.col("ordered_at").isNotNull()
    )
    buckets = cur.groupBy("table_id", gap_bucket("ordered_at", gap).alias("_b")).agg(
        F.min("ordered_at").alias("_first"),
        F.max("ordered_at").alias("_last"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum(F.when(F.col("status") == "Paid", F.col("total_amount"))).alias("_paid"),
    )
    labelled = label_bucket_sessions(buckets, "table_id", "_b", "_first", "_last", gap, "seating_start")
    return labelled.groupBy("table_id", "seating_start").agg(
        F.max("_last").alias("seating_end"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("_paid"), zero_money()).cast(MONEY_SUM).alias("paid_total"),
    )


TABLE_SEATINGS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT table_id, ordered_at, status, total_amount,
             lag(ordered_at) OVER (PARTITION BY table_id ORDER BY ordered_at) AS prev
      FROM cur WHERE ordered_at IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR ordered_at - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS starts FROM o),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY table_id ORDER BY ordered_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seating FROM f)
SELECT table_id, MIN(ordered_at) AS seating_start, MAX(ordered_at) AS seating_end, COUNT(*) AS orders,
       CAST(COALESCE(SUM(CASE WHEN status = 'Paid' THEN total_amount END), 0) AS DECIMAL(20,2)) AS paid_total
FROM s GROUP BY table_id, seating
"""


# ------------------------------------------------------------------ menu and lines


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines charged at a price other than the item's current menu price."""
    t = Tables(spark, data_dir)
    lines = first_lines(t["order_items"], with_total=False)
    menu = t["menu_items"].select("item_id", F.col("price").alias("menu_price"))
    return lines.join(menu, "item_id").where(
        F.col("unit_price").isNotNull() & F.col("menu_price").isNotNull() & (F.col("unit_price") != F.col("menu_price"))
    ).select(
        "order_id", "item_id", "unit_price", "menu_price", (F.col("unit_price") - F.col("menu_price")).cast("decimal(11,2)").alias("diff")
    )


PRICE_DRIFT_SQL = f"""
WITH {FIRST_LINES_CTE}
SELECT l.order_id, l.item_id, l.unit_price, m.price AS menu_price, CAST(l.unit_price - m.price AS DECIMAL(11,2)) AS diff
FROM lines l JOIN menu_items m USING (item_id)
WHERE l.unit_price IS NOT NULL AND m.price IS NOT NULL AND l.unit_price <> m.price
"""


def unsold_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items that appear on no order line at all."""
    t = Tables(spark, data_dir)
    return t["menu_items"].select("item_id", "name", "category_id", "is_available").join(
        t["order_items"].select("item_id").distinct(), "item_id", "left_anti"
    )


UNSOLD_MENU_ITEMS_SQL = """
SELECT item_id, name, category_id, is_available FROM menu_items m
WHERE NOT EXISTS (SELECT 1 FROM order_items o WHERE o.item_id = m.item_id)
"""


def category_menu_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, availability and price range of the menu per category id found
    in the menu, unknown categories included."""
    t = Tables(spark, data_dir)
    agg = t["menu_items"].groupBy("category_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("is_available")).alias("available"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )
    names = t["categories"].select("category_id", F.col("name").alias("category_name"))
    return agg.join(names, "category_id", "left").select(
        "category_id", "category_name", "items", "available", "priced", "min_price", "max_price", "avg_price"
    )


CATEGORY_MENU_PROFILE_SQL = """
SELECT m.category_id, c.name AS category_name, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE m.is_available) AS available, COUNT(m.price) AS priced,
       MIN(m.price) AS min_price, MAX(m.price) AS max_price, AVG(CAST(m.price AS DOUBLE)) AS avg_price
FROM menu_items m LEFT JOIN categories c USING (category_id)
GROUP BY m.category_id, c.name
"""
