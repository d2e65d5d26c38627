"""Streaming jobs over the order feed and the order lines.

Per-key state (the newest change of each order, the first entry of each
line in the quarterly detail) lives in Spark's checkpointed state stores: a streaming aggregation in
update mode emits, per micro-batch, only the keys that changed, and the sink
appends them to a change log. Reading the log's newest row per key gives the
upserted table at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brigade.functions.columns import MICROS_PER_HOUR, epoch_micros, first_reason, line_total, micros_to_timestamp, ntz
from brigade.plans.common import REPORT_AS_OF, Tables
from brigade.plans.sales import build_quarter_sales_detail
from brigade.session import work_dir
from brigade.sources.sinks import nothing_written
from brigade.streaming.runner import ChangeLog, run_available, table_stream

ORDER_COLUMNS = ("table_id", "staff_id", "ordered_at", "status", "total_amount", "changed_at")
ORDER_SCHEMA = (
    "order_id bigint, table_id bigint, staff_id bigint, ordered_at timestamp_ntz, status string, "
    "total_amount decimal(10,2), changed_at timestamp_ntz, changes int"
)


# ------------------------------------------------------------------ current orders


def current_order_updates(feed: DataFrame) -> DataFrame:
    """Streaming current state per order: replays are dropped by
    (order_id, changed_at), and the newest change wins whatever its arrival."""
    distinct = feed.dropDuplicates(["order_id", "changed_at"])
    agg = distinct.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_COLUMNS), F.col("changed_at")).alias("_row"),
        F.count(F.lit(1)).cast("int").alias("changes"),
    )
    return agg.select("order_id", *[F.col("_row")[c].alias(c) for c in ORDER_COLUMNS], "changes")


def current_order_table(spark: SparkSession, root: str) -> DataFrame:
    return ChangeLog(spark, f"{root}/orders").latest(["order_id"], [*ORDER_COLUMNS, "changes"], ORDER_SCHEMA)


def keep_current_orders(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the order table under ``root`` up to date with the feed files in
    ``source`` and return it. Rerunning with more files resumes the stream."""
    log = ChangeLog(spark, f"{root}/orders")
    stream = table_stream(spark, source, "guest_orders", max_files_per_trigger)
    run_available(current_order_updates(stream), f"{root}/_checkpoints/orders", log.write, "update")
    log.compact(["order_id"], [*ORDER_COLUMNS, "changes"], ORDER_SCHEMA)
    return current_order_table(spark, root)


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order table kept up to date from the streamed feed."""
    return keep_current_orders(spark, data_dir, work_dir(spark, "stream_current_orders"))


# ------------------------------------------------------------------ quarterly detail

LINE_SCHEMA = "order_id bigint, item_id bigint, quantity int, unit_price decimal(10,2), received_at timestamp_ntz"


def first_line_updates(lines: DataFrame) -> DataFrame:
    """Streaming first entry (earliest received_at) of each order line key."""
    agg = lines.groupBy("order_id", "item_id").agg(
        F.min_by(F.struct("quantity", "unit_price", "received_at"), F.col("received_at")).alias("_row")
    )
    return agg.select("order_id", "item_id", "_row.quantity", "_row.unit_price", "_row.received_at")


def keep_quarter_sales_detail(
    spark: SparkSession, source: str, lookups: str, root: str, as_of: dt.date = REPORT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream orders and lines from ``source`` into their state logs under
    ``root`` and return the quarterly detail over the current state, with the
    fixed lookup tables of ``lookups``."""
    orders = keep_current_orders(spark, source, root, max_files_per_trigger)
    line_log = ChangeLog(spark, f"{root}/lines")
    run_available(
        first_line_updates(table_stream(spark, source, "order_items", max_files_per_trigger)),
        f"{root}/_checkpoints/lines",
        line_log.write,
        "update",
    )
    kept = (["order_id", "item_id"], ["quantity", "unit_price", "received_at"], LINE_SCHEMA)
    line_log.compact(*kept)
    lines = line_log.latest(*kept).withColumn("line_total", line_total())
    t = Tables(spark, lookups)
    return build_quarter_sales_detail(
        orders.select("order_id", "table_id", "staff_id", "ordered_at"),
        lines,
        t["dining_tables"],
        t["staff"],
        t["menu_items"],
        t["categories"],
        as_of,
    )


def stream_quarter_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly sales detail kept current while orders and lines stream in."""
    return keep_quarter_sales_detail(spark, data_dir, data_dir, work_dir(spark, "stream_quarter_sales_detail"))


# ------------------------------------------------------------------ paid revenue windows

WINDOW_MICROS = 15 * 60 * 1_000_000
LATE_MICROS = 2 * MICROS_PER_HOUR
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, paid_orders bigint, revenue decimal(20,2)"
CONTRIB_SCHEMA = "order_id bigint, changed_at timestamp_ntz, total_amount decimal(10,2), _arrived timestamp_ntz, day date"
CLOCK_SCHEMA = "clock timestamp_ntz, closed_until timestamp_ntz, last_day date"
# An order's first Paid change can only move earlier by at most the lateness
# bound (a change that is not late arrives within two hours of happening), so
# closing a range of windows needs the contributions of its days and the day
# before.
LOOKBACK_DAYS = 1


def _window_start(ts: str):
    return micros_to_timestamp(F.floor(epoch_micros(ts) / F.lit(WINDOW_MICROS)) * F.lit(WINDOW_MICROS))


def _late():
    """True for a change received more than two hours after it happened, NULL without one of its times."""
    return F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) > F.lit(LATE_MICROS)


def _windows(firsts: DataFrame) -> DataFrame:
    return (
        firsts.groupBy(_window_start("changed_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("paid_orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
        .select(
            "window_start",
            F.timestamp_add("MICROSECOND", F.lit(WINDOW_MICROS), F.col("window_start")).alias("window_end"),
            "paid_orders",
            "revenue",
        )
    )


def first_paid_updates(feed: DataFrame) -> DataFrame:
    """Streaming first Paid change per order (changes that are not late),
    kept in the query's state store; update mode emits the orders touched in
    each micro-batch with their current first Paid change and the latest
    arrival time seen for them."""
    # Column by column, since Spark sorts all rows to aggregate structs.
    return (
        feed.where(~_late() & (F.col("status") == "Paid"))
        .groupBy("order_id")
        .agg(
            F.min("changed_at").alias("changed_at"),
            F.min_by("total_amount", "changed_at").alias("total_amount"),
            F.max("received_at").alias("_arrived"),
        )
    )


def keep_paid_revenue_windows(
    spark: SparkSession, source: str, root: str, final: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Paid revenue per 15-minute window of each order's first Paid change,
    from the streamed feed.

    Two queries read the feed. One writes changes received more than two
    hours after they happened to the quarantine log. The other keeps each
    order's first Paid change in Spark's state store and appends its updates
    to a contribution log; after each micro-batch it emits every window that
    can no longer change (the arrival clock is two hours past its end),
    reading only the contribution days those windows and the lateness bound
    can touch. With ``final`` the windows still open when the available input
    ends are emitted too, treating that as the end of the feed."""
    late_log = ChangeLog(spark, f"{root}/quarantine")
    contrib = ChangeLog(spark, f"{root}/contributions")
    clock_log = ChangeLog(spark, f"{root}/clock")
    window_log = ChangeLog(spark, f"{root}/windows")

    late = table_stream(spark, source, "guest_orders", max_files_per_trigger).where(_late())
    run_available(late, f"{root}/_checkpoints/late", late_log.write)

    def windows_between(lo, hi, epoch: int | None = None) -> DataFrame:
        """The windows starting in [lo, hi) (either bound may be None), while
        micro-batch ``epoch`` is not in the clock log yet."""
        rows = contrib.read(CONTRIB_SCHEMA)
        if hi is not None:
            rows = rows.where(F.col("day") <= F.to_date(ntz(hi)))
        if lo is not None:
            since = F.date_sub(F.to_date(ntz(lo)), LOOKBACK_DAYS)
            # Micro-batches before the first one that reaches these days are not opened.
            reaching = clock_log.read(CLOCK_SCHEMA).where(F.col("last_day") >= since).agg(F.min("epoch")).first()[0]
            start = epoch if reaching is None else reaching
            rows = rows.where((F.col("day") >= since) & (F.col("epoch") >= F.lit(start)))
        firsts = rows.groupBy("order_id").agg(*[F.max_by(c, "epoch").alias(c) for c in ("changed_at", "total_amount")])
        if lo is not None:
            firsts = firsts.where(_window_start("changed_at") >= ntz(lo))
        if hi is not None:
            firsts = firsts.where(_window_start("changed_at") < ntz(hi))
        return _windows(firsts)

    def sink(batch: DataFrame, epoch: int) -> None:
        # Sorted by day, so that a read for some days skips the rest of a file.
        # A folder for each day would take a file for each day and task.
        contrib.write(batch.withColumn("day", F.to_date("changed_at")).sortWithinPartitions("day"), epoch)
        state = clock_log.read(CLOCK_SCHEMA).agg(F.max("clock").alias("clock"), F.max("closed_until").alias("closed")).first()
        try:
            new = spark.read.parquet(f"{contrib.root}/epoch={epoch}").agg(F.max("_arrived").alias("arrived"), F.max("day").alias("day")).first()
        except AnalysisException as exc:
            if not nothing_written(exc):
                raise
            new = Row(arrived=None, day=None)  # an empty micro-batch leaves no data files
        clock = max((c for c in (state.clock, new.arrived) if c is not None), default=None)
        if clock is None:
            return
        # Windows whose end lies two hours or more before the clock are final.
        ready = _window_start_value(clock - dt.timedelta(microseconds=LATE_MICROS) - dt.timedelta(microseconds=WINDOW_MICROS))
        ready = ready + dt.timedelta(microseconds=WINDOW_MICROS)
        if state.closed is None or ready > state.closed:
            window_log.write(windows_between(state.closed, ready, epoch), epoch)
            closed = ready
        else:
            closed = state.closed
        clock_log.write(spark.createDataFrame([(clock, closed, new.day)], CLOCK_SCHEMA), epoch)

    run_available(
        first_paid_updates(table_stream(spark, source, "guest_orders", max_files_per_trigger)),
        f"{root}/_checkpoints/paid",
        sink,
        "update",
    )
    if final:
        closed = clock_log.read(CLOCK_SCHEMA).agg(F.max("closed_until")).first()[0]
        flush = ChangeLog(spark, f"{root}/windows_open")
        flush.write(windows_between(closed, None), 0)
        return window_log.read(WINDOW_SCHEMA).drop("epoch").unionByName(flush.read(WINDOW_SCHEMA).drop("epoch"))
    return window_log.read(WINDOW_SCHEMA).drop("epoch")


def _window_start_value(ts: dt.datetime) -> dt.datetime:
    """Start of the 15-minute window holding ``ts`` (aligned to the hour)."""
    return ts.replace(minute=ts.minute - ts.minute % 15, second=0, microsecond=0)


def stream_paid_revenue_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue in 15-minute windows from the streamed change feed,
    leaving out changes that arrive more than two hours late."""
    return keep_paid_revenue_windows(spark, data_dir, work_dir(spark, "stream_paid_revenue_15min"))


STREAM_PAID_REVENUE_15MIN_SQL = """
WITH ok AS (SELECT * FROM guest_orders
            WHERE status = 'Paid' AND date_diff('microsecond', changed_at, received_at) <= 7200000000),
f AS (SELECT order_id, changed_at, total_amount FROM ok
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at) = 1)
SELECT make_timestamp(CAST(floor(epoch_us(changed_at) / 900000000) * 900000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(epoch_us(changed_at) / 900000000) * 900000000 + 900000000 AS BIGINT)) AS window_end,
       COUNT(*) AS paid_orders, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM f GROUP BY 1, 2
"""


# ------------------------------------------------------------------ line checks

LINE_COLUMNS = ("order_id", "item_id", "received_at", "quantity", "unit_price")
CHECKED_COLUMNS = ("order_id", "item_id", "received_at", "quantity", "line_total", "outcome", "reason")
CHECKED_SCHEMA = (
    "order_id bigint, item_id bigint, received_at timestamp_ntz, quantity int, unit_price decimal(10,2), "
    "line_total decimal(10,2), outcome string, reason string"
)


def _same_key(keys: DataFrame, lines: DataFrame):
    return keys["_order"].eqNullSafe(lines["order_id"]) & keys["_item"].eqNullSafe(lines["item_id"])


def _line_keys(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("order_id").alias("_order"), F.col("item_id").alias("_item"), "received_at")


def line_arrivals(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every distinct line of a micro-batch that isn't among the ``known`` lines
    of earlier ones. ``first`` is when its key first arrived, known lines
    included; it is NULL for a key that has arrived at one time only."""
    rows = lines.select(*LINE_COLUMNS, F.lit(False).alias("known"))
    if known is not None:
        keys = _line_keys(lines).select("_order", "_item").distinct()
        earlier = known.join(keys, _same_key(keys, known), "left_semi")
        rows = rows.unionByName(earlier.select(*LINE_COLUMNS, F.lit(True).alias("known")))
    new = rows.groupBy(*LINE_COLUMNS).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")
    times = _line_keys(rows).groupBy("_order", "_item").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    repeated = times.where(F.col("first") < F.col("last"))
    return new.join(repeated, _same_key(repeated, new), "left").select(*LINE_COLUMNS, "first")


def checked_lines(arrivals: DataFrame) -> DataFrame:
    """The check of each line of ``line_arrivals``: quantity, missing price, or
    a repeat of a key received earlier."""
    reason = first_reason(
        ("quantity", F.col("quantity") <= 0),
        ("not_null", F.col("unit_price").isNull()),
        ("repeat_key", F.col("received_at") > F.col("first")),
    )
    return arrivals.select(
        *LINE_COLUMNS,
        line_total().alias("line_total"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")).alias("outcome"),
        reason.alias("reason"),
    )


def keep_line_checks(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Check streamed lines into an accepted table and a quarantine table
    under ``root``; returns every checked row.

    These two tables are also the memory of the stream: a micro-batch looks up
    its line keys in what the ones before it wrote. So no executor holds all
    lines in a state store, and a micro-batch that is run again after a failure
    sees the same earlier lines."""
    accepted = ChangeLog(spark, f"{root}/accepted")
    quarantine = ChangeLog(spark, f"{root}/quarantine")

    def checked_before(epoch: int | None = None) -> DataFrame:
        rows = accepted.read(CHECKED_SCHEMA).unionByName(quarantine.read(CHECKED_SCHEMA))
        return rows if epoch is None else rows.where(F.col("epoch") < epoch)

    def sink(batch: DataFrame, epoch: int) -> None:
        checked = checked_lines(line_arrivals(batch, checked_before(epoch) if epoch else None)).persist()
        accepted.write(checked.where(F.col("outcome") == "accepted"), epoch)
        quarantine.write(checked.where(F.col("outcome") == "quarantined"), epoch)
        checked.unpersist()

    run_available(table_stream(spark, source, "order_items", max_files_per_trigger), f"{root}/_checkpoints/lines", sink)
    return checked_before().select(*CHECKED_COLUMNS)


def stream_line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines checked as they stream in: replays dropped, rule breakers
    routed to quarantine with their reason."""
    return keep_line_checks(spark, data_dir, work_dir(spark, "stream_line_checks"))


STREAM_LINE_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT *, received_at > MIN(received_at) OVER (PARTITION BY order_id, item_id) AS rep FROM d)
SELECT order_id, item_id, received_at, quantity,
       TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS line_total,
       CASE WHEN quantity <= 0 OR unit_price IS NULL OR rep THEN 'quarantined' ELSE 'accepted' END AS outcome,
       CASE WHEN quantity <= 0 THEN 'quantity' WHEN unit_price IS NULL THEN 'not_null' WHEN rep THEN 'repeat_key' END AS reason
FROM r
"""
