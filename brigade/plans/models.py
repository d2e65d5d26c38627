"""Forecasting daily orders and scoring the cancellation risk of open orders.

Both models are fitted on aggregates that Spark computes from the whole
order feed. The forecast works on one row per calendar day (a series whose
length is bounded by the calendar, not by the data volume); the risk model
is a logistic regression trained with Spark ML on one row per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators.feed import current_orders, lines_by_order
from brigade.plans.common import Tables
from brigade.session import checkpointed

# ------------------------------------------------------------------ daily forecast


def daily_orders(guest_orders: DataFrame) -> DataFrame:
    """Current orders per calendar day, days without orders filled with 0."""
    cur = current_orders(guest_orders, columns=("ordered_at",)).where(F.col("ordered_at").isNotNull())
    counts = cur.groupBy(F.to_date("ordered_at").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce("orders", F.lit(0)).cast("double").alias("orders"))


def forecast_daily(
    series: DataFrame, horizon: int = 28, level_days: int = 28, cutoff: dt.date | None = None
) -> DataFrame:
    """Forecast a daily series ``horizon`` days past its last day (or past
    ``cutoff``): the mean of the last ``level_days`` days times a weekday
    profile, with a 95% band from the in-sample error spread.

    The weekday profile is each weekday's mean over the whole history relative
    to the overall mean. It is shrunk towards 1, halfway at eight weeks and less
    with more of them, so that noise does not pass for a weekly pattern. Every figure is a Spark aggregate over the calendar-bounded
    daily rows, passed on as a scalar subquery."""
    if cutoff is not None:
        series = series.where(F.col("day") <= F.lit(cutoff))
    last = series.select(F.max("day")).scalar()
    level = series.where(F.col("day") > F.date_sub(last, level_days)).select(F.avg("orders")).scalar()
    mean = series.select(F.avg("orders")).scalar()
    weeks = series.select(F.count("*") / 7.0).scalar()
    profile = series.groupBy(F.weekday("day").alias("wd")).agg(F.avg("orders").alias("wd_mean")).select(
        "wd",
        F.when(mean > 0, F.lit(1.0) + (F.col("wd_mean") / mean - F.lit(1.0)) * weeks / (weeks + F.lit(8.0))).otherwise(F.lit(1.0)).alias("factor"),
    )
    fitted = series.withColumn("wd", F.weekday("day")).join(profile, "wd").withColumn("pred", level * F.col("factor"))
    rmse = fitted.select(F.sqrt(F.avg((F.col("orders") - F.col("pred")) ** 2))).scalar()
    steps = series.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    future = steps.select(F.date_add(last, F.col("step")).alias("forecast_date")).withColumn("wd", F.weekday("forecast_date"))
    out = future.join(profile, "wd", "left").withColumn("expected", level * F.coalesce("factor", F.lit(1.0)))
    return out.select(
        "forecast_date",
        (F.col("wd") + 1).alias("weekday"),
        F.col("expected").alias("expected_orders"),
        F.greatest(F.lit(0.0), F.col("expected") - F.lit(1.96) * rmse).alias("low"),
        (F.col("expected") + F.lit(1.96) * rmse).alias("high"),
    )


def daily_order_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Orders per day for the four weeks after the data ends, from the
    history of current orders."""
    return forecast_daily(daily_orders(Tables(spark, data_dir)["guest_orders"]), horizon)


# ------------------------------------------------------------------ cancellation risk

FEATURES = ["hour", "weekday", "lines", "basket", "capacity", "window_seat", "staff_rate", "table_rate"]


def order_features(t: Tables) -> DataFrame:
    """One row per current order with a final or open status: its features
    and, for closed orders, the label (1 = cancelled)."""
    cur = current_orders(t["guest_orders"], columns=("table_id", "staff_id", "ordered_at", "status"))
    cur = cur.where(F.col("status").isin("Paid", "Cancelled", "Pending", "Served"))
    lines = lines_by_order(t["order_items"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("line_amount"), F.lit(0)).cast("double").alias("basket")
    )
    seats = t["dining_tables"].select("table_id", "capacity", "is_window_seat")
    rows = (
        cur.join(lines, "order_id", "left")
        .join(seats, "table_id", "left")
        .select(
            "order_id",
            "table_id",
            "staff_id",
            "status",
            F.coalesce(F.hour("ordered_at"), F.lit(12)).cast("double").alias("hour"),
            F.coalesce(F.weekday("ordered_at"), F.lit(3)).cast("double").alias("weekday"),
            F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
            (F.signum(F.coalesce("basket", F.lit(0.0))) * F.log1p(F.abs(F.coalesce("basket", F.lit(0.0))))).alias("basket"),
            F.coalesce("capacity", F.lit(0)).cast("double").alias("capacity"),
            F.coalesce(F.col("is_window_seat").cast("double"), F.lit(0.5)).alias("window_seat"),
            F.when(F.col("status") == "Cancelled", 1.0).when(F.col("status") == "Paid", 0.0).alias("label"),
        )
    )
    return rows


def _smoothed_rate(rows: DataFrame, key: str, name: str, prior_weight: float = 20.0) -> DataFrame:
    """Leave-one-out cancellation rate of the order's staff member or table,
    shrunk towards the overall rate: the order's own label never feeds its
    own feature."""
    closed = rows.where(F.col("label").isNotNull())
    overall = F.coalesce(closed.select(F.avg("label")).scalar(), F.lit(0.0))
    per_key = closed.groupBy(key).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    out = rows.join(per_key, key, "left").withColumn("_p", overall)
    own = F.coalesce(F.col("label"), F.lit(0.0))
    own_n = F.when(F.col("label").isNotNull(), 1).otherwise(0)
    pos = F.coalesce(F.col("_pos"), F.lit(0.0)) - own
    n = F.coalesce(F.col("_n"), F.lit(0)) - own_n
    return out.withColumn(name, (pos + F.lit(prior_weight) * F.col("_p")) / (n + F.lit(prior_weight))).drop("_pos", "_n", "_p")


def risk_frame(t: Tables) -> DataFrame:
    rows = order_features(t)
    rows = _smoothed_rate(rows, "staff_id", "staff_rate")
    return _smoothed_rate(rows, "table_id", "table_rate")


def train_risk_model(train: DataFrame):
    """A logistic regression on standardised features, trained with Spark ML."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("p_cancel", vector_to_array("probability")[1])


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each open order (Pending or Served) ends cancelled, from a
    model trained on orders whose final status (Paid or Cancelled) is known."""
    frame = checkpointed(risk_frame(Tables(spark, data_dir)))
    model = train_risk_model(frame.where(F.col("label").isNotNull()))
    open_orders = frame.where(F.col("label").isNull())
    return score(model, open_orders).select("order_id", "status", "p_cancel")
