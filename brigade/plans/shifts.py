"""Shift jobs: payroll hours, replays, and jobs that relate shift intervals
to orders and to each other.

A shift covers the half-open interval from ``shift_date + start_time`` for
``end - start`` (plus 24 hours when it ends after midnight), so it lasts
less than a day and touches at most two calendar days. Interval questions
are therefore equi-joins on (employee, day) or (employee, hour) buckets plus
an interval condition, never a cross join or an all-pairs join per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_start,
    epoch_micros,
    micros_to_timestamp,
    shift_span_micros,
    signed_hours,
    week_start,
    wrapped_hours,
)
from brigade.operators.feed import current_orders
from brigade.operators.sequences import bucketed_running_sum
from brigade.plans.common import CURRENT_ORDERS_CTE, Tables
from brigade.plans.loads import SIGNED_HOURS_SQL


def shift_hours_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per shift with overnight shifts wrapped past midnight, next to
    the stored signed figure."""
    shifts = Tables(spark, data_dir)["shifts"]
    return shifts.select(
        "shift_id",
        "staff_id",
        "shift_date",
        signed_hours().alias("signed_hours"),
        wrapped_hours().alias("hours"),
        (F.col("end_time") < F.col("start_time")).alias("crosses_midnight"),
    )


WRAPPED_MICROS_SQL = "(end_time - start_time + CASE WHEN end_time < start_time THEN 86400000000 ELSE 0 END)"
WRAPPED_HOURS_SQL = f"CAST(sign({WRAPPED_MICROS_SQL}) * floor((abs({WRAPPED_MICROS_SQL}) + 18000000) / 36000000) / 100 AS DECIMAL(4,2))"

SHIFT_HOURS_WRAPPED_SQL = f"""
SELECT shift_id, staff_id, shift_date, {SIGNED_HOURS_SQL} AS signed_hours, {WRAPPED_HOURS_SQL} AS hours,
       end_time < start_time AS crosses_midnight
FROM shifts
"""


def staff_hours_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts and wrapped hours per employee and week (weeks start on Monday)."""
    shifts = Tables(spark, data_dir)["shifts"].where(F.col("end_time").isNotNull())
    return shifts.groupBy("staff_id", week_start("shift_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum(wrapped_hours()).cast("decimal(14,2)").alias("hours"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("overnight"),
    )


STAFF_HOURS_WEEKLY_SQL = f"""
SELECT staff_id, CAST(date_trunc('week', shift_date) AS DATE) AS week_start, COUNT(*) AS shifts,
       CAST(SUM({WRAPPED_HOURS_SQL}) AS DECIMAL(14,2)) AS hours,
       COUNT(*) FILTER (WHERE end_time < start_time) AS overnight
FROM shifts WHERE end_time IS NOT NULL GROUP BY 1, 2
"""


def duplicate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts that replay an earlier one (same employee, date, start and end)
    under a new id, with the group's first id and size."""
    shifts = Tables(spark, data_dir)["shifts"].where(F.col("end_time").isNotNull())
    same = ["staff_id", "shift_date", "start_time", "end_time"]
    groups = (
        shifts.groupBy(*same)
        .agg(F.min("shift_id").alias("first_shift_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        shifts.join(groups, same)
        .where(F.col("shift_id") != F.col("first_shift_id"))
        .select("shift_id", "first_shift_id", "copies")
    )


DUPLICATE_SHIFTS_SQL = """
WITH g AS (SELECT *, MIN(shift_id) OVER w AS first_shift_id, COUNT(*) OVER w AS copies FROM shifts
           WHERE end_time IS NOT NULL
           WINDOW w AS (PARTITION BY staff_id, shift_date, start_time, end_time))
SELECT shift_id, first_shift_id, copies FROM g WHERE shift_id <> first_shift_id
"""


def shift_intervals(shifts: DataFrame) -> DataFrame:
    """Non-empty shift intervals in microseconds since 1970: (shift_id,
    staff_id, shift_date, s, e) with e - s below one day."""
    span = shift_span_micros(wrap=True)
    start = epoch_micros(day_start("shift_date")) + F.col("start_time")
    return (
        shifts.where(F.col("end_time").isNotNull())
        .select("shift_id", "staff_id", "shift_date", start.alias("s"), (start + span).alias("e"))
        .where(F.col("e") > F.col("s"))
    )


def _days_touched(s: str = "s", e: str = "e"):
    """The one or two day numbers an interval [s, e) touches."""
    first = F.floor(F.col(s) / F.lit(MICROS_PER_DAY))
    last = F.floor((F.col(e) - 1) / F.lit(MICROS_PER_DAY))
    return F.sequence(first, last)


def orders_outside_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders taken at a moment none of the employee's shifts covers.

    Each shift is listed under the one or two days it touches; an order looks
    only at its employee's shifts listed under its own day, so the join key is
    (employee, day) and a busy employee's orders spread over many days."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("staff_id", "ordered_at")).where(F.col("ordered_at").isNotNull())
    orders = orders.withColumn("_t", epoch_micros("ordered_at")).withColumn("_day", F.floor(F.col("_t") / F.lit(MICROS_PER_DAY)))
    by_day = shift_intervals(t["shifts"]).select("staff_id", "s", "e", F.explode(_days_touched()).alias("_day"))
    cond = (
        (orders["staff_id"] == by_day["staff_id"])
        & (orders["_day"] == by_day["_day"])
        & (by_day["s"] <= orders["_t"])
        & (orders["_t"] < by_day["e"])
    )
    uncovered = orders.join(by_day, cond, "left_anti")
    same_day = t["shifts"].groupBy("staff_id", F.col("shift_date").alias("_date")).agg(F.count(F.lit(1)).alias("shifts_that_day"))
    return uncovered.withColumn("_date", F.to_date("ordered_at")).join(same_day, ["staff_id", "_date"], "left").select(
        "order_id", "staff_id", "ordered_at", F.coalesce("shifts_that_day", F.lit(0)).cast("bigint").alias("shifts_that_day")
    )


SHIFT_INTERVALS_CTE = f"""
iv AS (SELECT shift_id, staff_id, epoch_us(CAST(shift_date AS TIMESTAMP)) + start_time AS s,
              epoch_us(CAST(shift_date AS TIMESTAMP)) + start_time + {WRAPPED_MICROS_SQL} AS e
       FROM shifts WHERE end_time IS NOT NULL AND {WRAPPED_MICROS_SQL} > 0)"""

ORDERS_OUTSIDE_SHIFT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {SHIFT_INTERVALS_CTE}
SELECT o.order_id, o.staff_id, o.ordered_at,
       (SELECT COUNT(*) FROM shifts h WHERE h.staff_id = o.staff_id AND h.shift_date = CAST(o.ordered_at AS DATE)) AS shifts_that_day
FROM cur o
WHERE o.ordered_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM iv WHERE iv.staff_id = o.staff_id AND iv.s <= epoch_us(o.ordered_at) AND epoch_us(o.ordered_at) < iv.e)
"""


def overlapping_shifts(spark: SparkSession, data_dir: str, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Pairs of shifts of the same employee whose intervals overlap.

    For a pair that overlaps, the later-starting shift starts inside the
    other. So each shift is listed under every hour bucket it covers, each
    shift is looked up once under the bucket of its own start, and the join
    on (employee, bucket) only meets shifts that are on duty in the same
    hour: the work follows the number of overlaps, not the square of an
    employee's shift count."""
    iv = shift_intervals(Tables(spark, data_dir)["shifts"])
    covering = iv.select(
        "staff_id",
        F.col("shift_id").alias("a_id"),
        F.col("s").alias("a_s"),
        F.col("e").alias("a_e"),
        F.explode(F.sequence(F.floor(F.col("s") / F.lit(bucket_micros)), F.floor((F.col("e") - 1) / F.lit(bucket_micros)))).alias("_b"),
    )
    starting = iv.select(
        F.col("staff_id").alias("b_staff"),
        F.col("shift_id").alias("b_id"),
        F.col("s").alias("b_s"),
        F.col("e").alias("b_e"),
        F.floor(F.col("s") / F.lit(bucket_micros)).alias("b_b"),
    )
    later = (F.col("b_s") > F.col("a_s")) | ((F.col("b_s") == F.col("a_s")) & (F.col("b_id") > F.col("a_id")))
    pairs = covering.join(
        starting,
        (F.col("staff_id") == F.col("b_staff")) & (F.col("_b") == F.col("b_b")) & (F.col("b_s") < F.col("a_e")) & later,
    )
    return pairs.select(
        "staff_id",
        F.least("a_id", "b_id").alias("shift_a"),
        F.greatest("a_id", "b_id").alias("shift_b"),
        F.floor((F.least("a_e", "b_e") - F.col("b_s")) / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("overlap_seconds"),
    )


OVERLAPPING_SHIFTS_SQL = f"""
WITH {SHIFT_INTERVALS_CTE}
SELECT a.staff_id, a.shift_id AS shift_a, b.shift_id AS shift_b,
       CAST(floor((least(a.e, b.e) - greatest(a.s, b.s)) / 1000000) AS BIGINT) AS overlap_seconds
FROM iv a JOIN iv b ON a.staff_id = b.staff_id AND a.shift_id < b.shift_id AND a.s < b.e AND b.s < a.e
"""


def staff_on_duty_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the largest number of distinct employees on shift at one
    instant, and the earliest instant it happens.

    Shifts are cut at midnight into per-day pieces. Per (employee, day) a
    running depth over the employee's own piece boundaries turns them into
    "comes on duty" / "goes off duty" steps, so an employee with overlapping
    or replayed shifts counts once. The day's running head count is then a
    bucketed running sum (per minute, plus one offset row per minute), so no
    task has to sort a whole day of events."""
    iv = shift_intervals(Tables(spark, data_dir)["shifts"])
    pieces = iv.select("staff_id", "s", "e", F.explode(_days_touched()).alias("day")).select(
        "staff_id",
        "day",
        F.greatest("s", F.col("day") * F.lit(MICROS_PER_DAY)).alias("s"),
        F.least("e", (F.col("day") + 1) * F.lit(MICROS_PER_DAY)).alias("e"),
    )
    edges = pieces.select("staff_id", "day", F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        pieces.where(F.col("e") < (F.col("day") + 1) * F.lit(MICROS_PER_DAY)).select(
            "staff_id", "day", F.col("e").alias("t"), F.lit(-1).alias("d")
        )
    )
    per_instant = edges.groupBy("staff_id", "day", "t").agg(F.sum("d").alias("d"))
    depth = F.sum("d").over(Window.partitionBy("staff_id", "day").orderBy("t"))
    steps = per_instant.withColumn("_depth", depth).select(
        "day",
        "t",
        ((F.col("_depth") > 0).cast("int") - ((F.col("_depth") - F.col("d")) > 0).cast("int")).alias("g"),
    )
    head_changes = steps.groupBy("day", "t").agg(F.sum("g").alias("g")).where(F.col("g") != 0)
    head_changes = head_changes.withColumn("minute", F.floor(F.col("t") / F.lit(60 * MICROS_PER_SECOND)))
    counted = bucketed_running_sum(head_changes, "day", "t", "minute", "g", "on_duty")
    peaks = counted.groupBy("day").agg(
        F.max("on_duty").alias("peak_staff"),
        F.max_by("t", F.struct(F.col("on_duty"), -F.col("t"))).alias("peak_t"),
    )
    return peaks.where(F.col("peak_staff") > 0).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("duty_date"),
        F.col("peak_staff").cast("bigint").alias("peak_staff"),
        micros_to_timestamp(F.col("peak_t")).alias("peak_at"),
    )


STAFF_ON_DUTY_PEAK_SQL = f"""
WITH {SHIFT_INTERVALS_CTE},
p AS (SELECT staff_id, d AS day, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e
      FROM iv, LATERAL (SELECT unnest(range(CAST(floor(s / 86400000000) AS BIGINT), CAST(floor((e - 1) / 86400000000) AS BIGINT) + 1)) AS d)),
c AS (SELECT DISTINCT day, s AS t FROM p),
n AS (SELECT c.day, c.t, COUNT(DISTINCT p.staff_id) AS on_duty FROM c JOIN p ON p.day = c.day AND p.s <= c.t AND c.t < p.e GROUP BY 1, 2),
best AS (SELECT day, MAX(on_duty) AS peak FROM n GROUP BY day)
SELECT CAST(DATE '1970-01-01' + CAST(n.day AS INTEGER) AS DATE) AS duty_date, CAST(b.peak AS BIGINT) AS peak_staff,
       make_timestamp(MIN(n.t)) AS peak_at
FROM n JOIN best b ON b.day = n.day AND n.on_duty = b.peak
GROUP BY n.day, b.peak
"""


def worked_time(shifts: DataFrame) -> DataFrame:
    """Microseconds worked per date (work_date, worked), overnight shifts split at
    midnight.

    An employee's time counts once however many shifts cover it. Within a day,
    each interval adds what lies beyond the latest end of those before it. Only
    the longest shift from each start matters, so replays are gone before that."""
    day = F.col("_day") * F.lit(MICROS_PER_DAY)
    parts = shift_intervals(shifts).select("staff_id", F.explode(_days_touched()).alias("_day"), "s", "e")
    within = parts.select("staff_id", "_day", F.greatest("s", day).alias("s"), F.least("e", day + MICROS_PER_DAY).alias("e"))
    longest = within.groupBy("staff_id", "_day", "s").agg(F.max("e").alias("e"))
    before = F.max("e").over(Window.partitionBy("staff_id", "_day").orderBy("s").rowsBetween(Window.unboundedPreceding, -1))
    # greatest() skips the NULL of the day's first interval.
    new = longest.select("_day", F.greatest(F.lit(0), F.col("e") - F.greatest("s", before)).alias("new"))
    return new.groupBy(F.to_date(micros_to_timestamp(F.col("_day") * F.lit(MICROS_PER_DAY))).alias("work_date")).agg(F.sum("new").alias("worked"))


def sales_per_labor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per hour worked, for each day with worked time or paid
    orders, to see how well staffing fits sales."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("ordered_at", "status", "total_amount"))
    paid = orders.where((F.col("status") == "Paid") & F.col("ordered_at").isNotNull())
    sales = paid.groupBy(F.to_date("ordered_at").alias("work_date")).agg(
        F.count(F.lit(1)).alias("paid_orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")
    )
    hours = F.coalesce("worked", F.lit(0)) / F.lit(MICROS_PER_HOUR)
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")
    return worked_time(t["shifts"]).join(sales, "work_date", "full").select(
        "work_date",
        hours.alias("worked_hours"),
        F.coalesce("paid_orders", F.lit(0)).alias("paid_orders"),
        revenue.alias("revenue"),
        F.when(hours > 0, revenue.cast("double") / hours).alias("revenue_per_hour"),
    )


SALES_PER_LABOR_HOUR_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
i AS (SELECT staff_id, shift_date + to_microseconds(start_time) AS s, shift_date + to_microseconds(start_time) + to_microseconds({WRAPPED_MICROS_SQL}) AS e
      FROM shifts WHERE end_time IS NOT NULL),
p AS (SELECT staff_id, CAST(s AS DATE) AS d, s, least(e, CAST(s AS DATE) + INTERVAL 1 DAY) AS e FROM i
      UNION ALL
      SELECT staff_id, CAST(e AS DATE), CAST(CAST(e AS DATE) AS TIMESTAMP), e FROM i WHERE CAST(e AS DATE) > CAST(s AS DATE)),
-- Every stretch between two neighbouring bounds of a day counts if any shift covers it.
b AS (SELECT staff_id, d, t, lead(t) OVER (PARTITION BY staff_id, d ORDER BY t) AS nxt
      FROM (SELECT staff_id, d, s AS t FROM p UNION SELECT staff_id, d, e FROM p)),
w AS (SELECT d AS work_date, SUM(date_diff('microsecond', t, nxt)) AS worked FROM b
      WHERE EXISTS (SELECT 1 FROM p WHERE p.staff_id = b.staff_id AND p.d = b.d AND p.s <= b.t AND p.e >= b.nxt) GROUP BY 1),
o AS (SELECT CAST(ordered_at AS DATE) AS work_date, COUNT(*) AS paid_orders, COALESCE(SUM(total_amount), 0) AS revenue
      FROM cur WHERE status = 'Paid' AND ordered_at IS NOT NULL GROUP BY 1)
SELECT work_date, COALESCE(worked, 0) / 3600000000.0::DOUBLE AS worked_hours, COALESCE(paid_orders, 0) AS paid_orders,
       CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN worked > 0 THEN CAST(COALESCE(revenue, 0) AS DOUBLE) / (worked / 3600000000.0::DOUBLE) END AS revenue_per_hour
FROM w FULL JOIN o USING (work_date) WHERE COALESCE(worked, 0) > 0 OR paid_orders > 0
"""
