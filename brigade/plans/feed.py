"""Jobs on the order change feed: current state, deduplicated changes,
publishing by quarter, status timelines and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.columns import MICROS_PER_HOUR, quarter_start, whole_seconds_between
from brigade.operators.feed import current_orders as current_order_state
from brigade.plans.common import CURRENT_ORDERS_CTE, Tables
from brigade.sources.sinks import publish_together, published_paths, write_table

ORDER_COLUMNS = ("table_id", "staff_id", "ordered_at", "status", "total_amount", "changed_at")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order, from its newest change, with the number of
    distinct changes seen. Late rows win when they are newest; replays
    change nothing."""
    feed = Tables(spark, data_dir)["guest_orders"]
    return current_order_state(feed, columns=ORDER_COLUMNS, changes=True)


def merge_orders_into(spark: SparkSession, data_dir: str, root: str, version: str) -> str:
    """Upsert the feed's orders into the order table published under ``root``,
    as a new version: each order keeps its newest change, stored or new, so
    merging the same feed again changes nothing. Returns the table's path."""
    changes = Tables(spark, data_dir)["guest_orders"].select("order_id", *ORDER_COLUMNS)
    if stored := published_paths(spark, root):
        changes = changes.unionByName(spark.read.parquet(stored["orders"]).select(*changes.columns))
    return publish_together(spark, root, {"orders": current_order_state(changes, columns=ORDER_COLUMNS)}, version)["orders"]


CURRENT_ORDERS_SQL = """
SELECT order_id, table_id, staff_id, ordered_at, status, total_amount, changed_at,
       CAST(COUNT(*) OVER (PARTITION BY order_id) AS INTEGER) AS changes
FROM (SELECT DISTINCT * FROM guest_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
"""


def dedupe_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct change of the feed once, with its delivery count.

    Rows equal in (order_id, changed_at) are copies, so every other column is
    taken with ``any_value`` from the group and combined map-side."""
    feed = Tables(spark, data_dir)["guest_orders"]
    others = ["table_id", "staff_id", "ordered_at", "status", "total_amount", "received_at"]
    return feed.groupBy("order_id", "changed_at").agg(
        *[F.any_value(c, ignoreNulls=False).alias(c) for c in others], F.count(F.lit(1)).alias("deliveries")
    )


DEDUPE_ORDER_FEED_SQL = """
SELECT order_id, changed_at, table_id, staff_id, ordered_at, status, total_amount, received_at, COUNT(*) AS deliveries
FROM guest_orders GROUP BY ALL
"""


def published_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with the first day of their calendar quarter, the
    partition column of the published order table."""
    feed = Tables(spark, data_dir)["guest_orders"]
    return current_order_state(feed, columns=ORDER_COLUMNS).withColumn("quarter_start", quarter_start("ordered_at"))


def publish_current_orders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current orders partitioned by quarter_start. With ``target`` the table
    is written there (never over a folder the job reads) and read back, so
    quarter reports can prune to their quarter's files."""
    rows = published_current_orders(spark, data_dir)
    if target is None:
        return rows
    write_table(rows.hint("rebalance", F.col("quarter_start")), target, mode="errorifexists", partition_by=["quarter_start"])
    return spark.read.parquet(target).select(*rows.columns)


PUBLISH_CURRENT_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT *, CAST(date_trunc('quarter', ordered_at) AS DATE) AS quarter_start FROM cur
"""


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order first reached each status, and seconds from its first
    change to being paid or cancelled (whichever came first)."""
    feed = Tables(spark, data_dir)["guest_orders"]

    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("changed_at")))

    agg = feed.groupBy("order_id").agg(
        F.min("changed_at").alias("first_change"),
        first("Pending").alias("pending_at"),
        first("Served").alias("served_at"),
        first("Paid").alias("paid_at"),
        first("Cancelled").alias("cancelled_at"),
    )
    closed = F.least("paid_at", "cancelled_at")
    return agg.withColumn("seconds_to_close", whole_seconds_between("first_change", closed))


ORDER_STATUS_DURATIONS_SQL = """
SELECT order_id, MIN(changed_at) AS first_change,
       MIN(changed_at) FILTER (WHERE status = 'Pending') AS pending_at,
       MIN(changed_at) FILTER (WHERE status = 'Served') AS served_at,
       MIN(changed_at) FILTER (WHERE status = 'Paid') AS paid_at,
       MIN(changed_at) FILTER (WHERE status = 'Cancelled') AS cancelled_at,
       CAST(floor(date_diff('microsecond', MIN(changed_at),
            least(MIN(changed_at) FILTER (WHERE status = 'Paid'), MIN(changed_at) FILTER (WHERE status = 'Cancelled')))
            / 1000000) AS BIGINT) AS seconds_to_close
FROM guest_orders GROUP BY order_id
"""


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of change: distinct changes, those that arrived more than an
    hour late, and the worst delay in whole seconds."""
    feed = Tables(spark, data_dir)["guest_orders"]
    changes = feed.groupBy("order_id", "changed_at").agg(F.min("received_at").alias("received_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    return changes.groupBy(F.to_date("changed_at").alias("change_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(delay > F.lit(MICROS_PER_HOUR)).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM guest_orders)
SELECT CAST(changed_at AS DATE) AS change_date, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE date_diff('microsecond', changed_at, received_at) > 3600000000) AS late,
       CAST(floor(MAX(date_diff('microsecond', changed_at, received_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
"""
