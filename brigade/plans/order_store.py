"""Jobs on the stored order tables: merging daily changes, archiving closed
orders, the history of every order, and how late changes restate sales."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.columns import ntz, quarter_bounds, quarter_start
from brigade.operators.feed import current_orders, earliest_per_key
from brigade.plans.common import CURRENT_ORDERS_CTE, Tables
from brigade.session import checkpointed
from brigade.sources.sinks import latest_version, publish_together, published_parts, published_paths

STATE = ("table_id", "staff_id", "ordered_at", "status", "total_amount")
MONEY_SUM = "decimal(20,2)"

# ------------------------------------------------------------------ daily merges


def merge_log(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What merging the feed's changes, one arrival day after another, does to
    each order: inserted, updated, or kept because the stored change is newer.

    All days are computed at once. A batch meets the newest change of all
    batches before it, which is a running maximum over an order's days;
    ``stored`` orders count as the first of them."""
    change = F.struct("changed_at", "status", "total_amount")
    days = feed.groupBy("order_id", F.to_date("received_at").alias("batch_date")).agg(F.max(change).alias("change"))
    if stored is not None:
        touched = stored.join(days.select("order_id").distinct(), "order_id", "left_semi")
        days = days.unionByName(touched.select("order_id", F.lit(None).cast("date").alias("batch_date"), change.alias("change")))
    earlier = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("batch_date")).rowsBetween(Window.unboundedPreceding, -1)
    merged = days.withColumn("old", F.max("change").over(earlier)).where("batch_date is not null")
    wins = F.col("old").isNull() | (F.col("change.changed_at") > F.col("old.changed_at"))
    new = F.when(wins, F.col("change")).otherwise(F.col("old"))
    return merged.select(
        "batch_date",
        "order_id",
        F.when(F.col("old").isNull(), "inserted").when(wins, "updated").otherwise("kept").alias("action"),
        F.col("old.status").alias("old_status"),
        new["status"].alias("new_status"),
        F.col("old.total_amount").alias("old_total"),
        new["total_amount"].alias("new_total"),
    )


def upsert_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order changes of each day into an order table that starts
    empty, and log what every merge did to each order it touched."""
    return merge_log(Tables(spark, data_dir)["guest_orders"])


def merge_order_batches(spark: SparkSession, data_dir: str, root: str, through: dt.date | None = None) -> DataFrame | None:
    """Merge all days that the order table published under ``root`` doesn't have
    yet, up to ``through``, and publish the table with the log of the merges.

    The version is the last merged day, so a restarted run resumes after it and
    merging a day again changes nothing. Returns the new part of the log, or
    None when there was nothing to merge."""
    feed = Tables(spark, data_dir)["guest_orders"]
    latest = latest_version(spark, root)
    if latest:
        feed = feed.where(F.col("received_at") >= ntz(dt.datetime.fromisoformat(latest["version"]) + dt.timedelta(days=1)))
    if through:
        feed = feed.where(F.col("received_at") < ntz(dt.datetime.combine(through, dt.time()) + dt.timedelta(days=1)))
    last = feed.agg(F.max(F.to_date("received_at"))).first()[0]
    if last is None:
        return None
    stored = spark.read.parquet(latest["tables"]["orders"]) if latest else None
    columns = ["order_id", *STATE, "changed_at"]
    changes = feed.select(*columns) if stored is None else feed.select(*columns).unionByName(stored)
    paths = publish_together(spark, root, {"orders": current_orders(changes), "merges": merge_log(feed, stored)}, last.isoformat())
    return spark.read.parquet(paths["merges"])


UPSERT_ORDER_BATCH_SQL = """
WITH c AS (SELECT CAST(received_at AS DATE) AS batch_date, * FROM guest_orders
           QUALIFY row_number() OVER (PARTITION BY order_id, CAST(received_at AS DATE) ORDER BY changed_at DESC) = 1),
s AS (SELECT c.*, p.order_id IS NOT NULL AS known, p.changed_at AS old_changed, p.status AS old_status, p.total_amount AS old_total
      FROM c LEFT JOIN c p ON p.order_id = c.order_id AND p.batch_date < c.batch_date
      QUALIFY row_number() OVER (PARTITION BY c.order_id, c.batch_date ORDER BY p.changed_at DESC NULLS LAST) = 1)
SELECT batch_date, order_id,
       CASE WHEN NOT known THEN 'inserted' WHEN changed_at > old_changed THEN 'updated' ELSE 'kept' END AS action,
       old_status, CASE WHEN NOT known OR changed_at > old_changed THEN status ELSE old_status END AS new_status,
       old_total, CASE WHEN NOT known OR changed_at > old_changed THEN total_amount ELSE old_total END AS new_total
FROM s
"""

# ------------------------------------------------------------------ archive

ARCHIVE_AS_OF = dt.date(2026, 11, 15)
LINE_COLUMNS = ("quantity", "unit_price", "received_at")
ARCHIVED = {"archived_orders": ["quarter_start"], "archived_order_items": ["quarter_start"]}


def _past(as_of: dt.date) -> Column:
    return F.coalesce(F.col("ordered_at") < ntz(quarter_bounds(as_of)[0]), F.lit(False))


def _closed(as_of: dt.date) -> Column:
    """Orders to archive: closed, and placed before the quarter of ``as_of``."""
    return _past(as_of) & F.coalesce(F.col("status").isin("Paid", "Cancelled"), F.lit(False))


def archive_report(orders: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per past quarter, the orders and lines that go to the archive, the orders
    that stay and the archived paid total."""
    closed = _closed(as_of)
    past = orders.where(_past(as_of)).withColumn("quarter_start", quarter_start("ordered_at"))
    counts = past.groupBy("quarter_start").agg(
        F.count_if(closed).alias("archived_orders"),
        F.count_if(~closed).alias("kept_orders"),
        F.sum(F.when(F.col("status") == "Paid", F.col("total_amount"))).alias("paid"),
    )
    moved = lines.select("order_id").join(past.where(closed).select("order_id", "quarter_start"), "order_id")
    return counts.join(moved.groupBy("quarter_start").agg(F.count(F.lit(1)).alias("moved")), "quarter_start", "left").select(
        "quarter_start",
        "archived_orders",
        F.coalesce("moved", F.lit(0)).alias("archived_lines"),
        "kept_orders",
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid_total"),
    )


def archive_closed_orders(spark: SparkSession, data_dir: str, as_of: dt.date = ARCHIVE_AS_OF) -> DataFrame:
    """What moving the closed orders of past quarters with their lines into the
    archive moves and leaves, per quarter."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("ordered_at", "status", "total_amount"))
    return archive_report(orders, t["order_items"].select("order_id", "item_id").distinct(), as_of)


def archive_closed_orders_into(spark: SparkSession, data_dir: str, root: str, version: str, as_of: dt.date = ARCHIVE_AS_OF) -> DataFrame:
    """Move closed orders and their lines from the working tables published under
    ``root`` (at first, from the raw tables) into an archive stored by quarter.

    Working tables and archive are published together or not at all. A version
    holds the whole working tables, but only its own part of the archive;
    ``read_archive`` reads all parts. A second run moves nothing and writes
    nothing. Returns the report of what moved."""
    if stored := published_paths(spark, root):
        orders, lines = spark.read.parquet(stored["orders"]), spark.read.parquet(stored["order_items"])
    else:
        t = Tables(spark, data_dir)
        orders = checkpointed(current_orders(t["guest_orders"]))
        lines = checkpointed(earliest_per_key(t["order_items"], ["order_id", "item_id"], "received_at", LINE_COLUMNS))
    report = checkpointed(archive_report(orders, lines, as_of))
    closed = orders.where(_closed(as_of)).withColumn("quarter_start", quarter_start("ordered_at"))
    if stored and report.where("archived_orders > 0").isEmpty():
        return report
    keys = closed.select("order_id", "quarter_start")
    tables = {
        "orders": orders.where(~_closed(as_of)),
        "order_items": lines.join(keys, "order_id", "left_anti"),
        "archived_orders": closed,
        "archived_order_items": lines.join(keys, "order_id"),
    }
    publish_together(spark, root, tables, version, partition_by=ARCHIVED)
    return report


def read_archive(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of ``archived_orders`` or ``archived_order_items`` under ``root``."""
    parts = [spark.read.parquet(path) for path in published_parts(spark, root, table)]
    return reduce(DataFrame.unionByName, parts)


ARCHIVE_CLOSED_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
p AS (SELECT *, CAST(date_trunc('quarter', ordered_at) AS DATE) AS quarter_start, COALESCE(status IN ('Paid', 'Cancelled'), FALSE) AS closed,
             (SELECT COUNT(DISTINCT item_id) FROM order_items i WHERE i.order_id = cur.order_id) AS lines
      FROM cur WHERE ordered_at < TIMESTAMP '2026-10-01 00:00:00')
SELECT quarter_start, COUNT(*) FILTER (WHERE closed) AS archived_orders,
       CAST(COALESCE(SUM(lines) FILTER (WHERE closed), 0) AS BIGINT) AS archived_lines, COUNT(*) FILTER (WHERE NOT closed) AS kept_orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status = 'Paid'), 0) AS DECIMAL(20,2)) AS paid_total
FROM p GROUP BY 1
"""

# ------------------------------------------------------------------ history


def state_periods(feed: DataFrame) -> DataFrame:
    """One row per period in which an order's state didn't change, numbered by
    time. When a change arrived doesn't matter."""
    state = F.struct(*STATE)
    changes = feed.groupBy("order_id", "changed_at").agg(F.any_value(state).alias("state"))
    by_time = Window.partitionBy("order_id").orderBy("changed_at")
    before = F.lag("state").over(by_time)
    starts = changes.withColumn("_new", before.isNull() | ~F.col("state").eqNullSafe(before)).where("_new")
    return starts.select(
        "order_id",
        F.row_number().over(by_time).alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(by_time).alias("valid_to"),
        "state.*",
    )


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every order's state, so that any past moment can be reported."""
    return state_periods(Tables(spark, data_dir)["guest_orders"])


def extend_order_history(spark: SparkSession, data_dir: str, root: str, through: dt.date) -> str:
    """Bring the history published under ``root`` up to the changes that arrived
    by the end of ``through``. Orders without new arrivals keep their rows; the
    others are built anew from their changes, since a late change may split a
    period. Returns the table's path."""
    end = ntz(dt.datetime.combine(through, dt.time()) + dt.timedelta(days=1))
    feed = Tables(spark, data_dir)["guest_orders"].where(F.col("received_at") < end)
    latest = latest_version(spark, root)
    if not latest:
        history = state_periods(feed)
    elif latest["version"] >= through.isoformat():
        return latest["tables"]["history"]
    else:
        start = ntz(dt.datetime.fromisoformat(latest["version"]) + dt.timedelta(days=1))
        touched = feed.where(F.col("received_at") >= start).select("order_id").distinct()
        kept = spark.read.parquet(latest["tables"]["history"]).join(touched, "order_id", "left_anti")
        history = kept.unionByName(state_periods(feed.join(touched, "order_id", "left_semi")))
    return publish_together(spark, root, {"history": history}, through.isoformat())["history"]


ORDER_STATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT order_id, changed_at, table_id, staff_id, ordered_at, status, total_amount FROM guest_orders),
g AS (SELECT *, lag(changed_at) OVER w IS NULL OR table_id IS DISTINCT FROM lag(table_id) OVER w OR staff_id IS DISTINCT FROM lag(staff_id) OVER w
        OR ordered_at IS DISTINCT FROM lag(ordered_at) OVER w OR status IS DISTINCT FROM lag(status) OVER w
        OR total_amount IS DISTINCT FROM lag(total_amount) OVER w AS opens
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY changed_at))
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       table_id, staff_id, ordered_at, status, total_amount
FROM g WHERE opens WINDOW w AS (PARTITION BY order_id ORDER BY changed_at)
"""

# ------------------------------------------------------------------ restatement

#: A date's sales are reported this many hours after midnight of the next day.
CLOSING_HOUR = 6


def _paid_per_day(states: DataFrame, orders: str, revenue: str) -> DataFrame:
    """Paid orders per date, from states that hold for ``sale_date``."""
    counts = states.where((F.col("status") == "Paid") & (F.to_date("ordered_at") == F.col("sale_date")))
    return counts.groupBy("sale_date").agg(F.count(F.lit(1)).alias(orders), F.sum("total_amount").alias(revenue))


def sales_restatement(spark: SparkSession, data_dir: str, closing_hour: int = CLOSING_HOUR) -> DataFrame:
    """Each day's paid sales as known at its close and as known now.

    An order can only count for dates that one of its changes names, so its
    state at the close is worked out for those dates alone."""
    feed = Tables(spark, data_dir)["guest_orders"]
    changes = feed.groupBy("order_id", "changed_at").agg(
        F.min("received_at").alias("received_at"), F.any_value(F.struct("ordered_at", "status", "total_amount")).alias("state")
    )
    dates = feed.where("ordered_at is not null").select("order_id", F.to_date("ordered_at").alias("sale_date")).distinct()
    close = F.date_add("sale_date", 1).cast("timestamp_ntz") + F.expr(f"interval {closing_hour} hours")
    known = changes.join(dates, "order_id").where(F.col("received_at") < close)
    at_close = known.groupBy("order_id", "sale_date").agg(F.max_by("state", "changed_at").alias("state")).select("sale_date", "state.*")
    now = current_orders(feed, columns=("ordered_at", "status", "total_amount")).withColumn("sale_date", F.to_date("ordered_at"))
    both = _paid_per_day(at_close, "reported_orders", "reported_revenue").join(_paid_per_day(now, "orders", "revenue"), "sale_date", "full")
    filled = both.select(
        "sale_date",
        F.coalesce("reported_orders", F.lit(0)).alias("reported_orders"),
        F.coalesce("reported_revenue", F.lit(0)).cast(MONEY_SUM).alias("reported_revenue"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    return filled.withColumn("restated", F.col("revenue") - F.col("reported_revenue"))


SALES_RESTATEMENT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (SELECT DISTINCT CAST(ordered_at AS DATE) AS sale_date FROM guest_orders WHERE ordered_at IS NOT NULL),
-- The state of every order at the close of every date.
s AS (SELECT d.sale_date, g.* FROM d JOIN guest_orders g ON g.received_at < d.sale_date + INTERVAL 30 HOUR
      QUALIFY row_number() OVER (PARTITION BY d.sale_date, order_id ORDER BY changed_at DESC) = 1),
r AS (SELECT sale_date, COUNT(*) AS n, COALESCE(SUM(total_amount), 0) AS revenue FROM s
      WHERE status = 'Paid' AND CAST(ordered_at AS DATE) = sale_date GROUP BY 1),
n AS (SELECT CAST(ordered_at AS DATE) AS sale_date, COUNT(*) AS n, COALESCE(SUM(total_amount), 0) AS revenue FROM cur
      WHERE status = 'Paid' AND ordered_at IS NOT NULL GROUP BY 1)
SELECT sale_date, COALESCE(r.n, 0) AS reported_orders, CAST(COALESCE(r.revenue, 0) AS DECIMAL(20,2)) AS reported_revenue,
       COALESCE(n.n, 0) AS orders, CAST(COALESCE(n.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(n.revenue, 0) - COALESCE(r.revenue, 0) AS DECIMAL(21,2)) AS restated
FROM r FULL JOIN n USING (sale_date)
"""
