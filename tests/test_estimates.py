"""Approximate statistics against exact answers, frequent pairs against a
brute-force count, and the two models against held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brigade.model import SPECS
from brigade.functions.columns import wrapped_hours
from brigade.operators.feed import current_orders
from brigade.plans import models, sketches
from brigade.plans.common import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck, scale_dirs


@pytest.mark.parametrize("scale", scale_dirs())
def test_distinct_items_within_five_percent(spark, scale):
    t = Tables(spark, data_dir(scale))
    orders = current_orders(t["guest_orders"], columns=("ordered_at",)).where(F.col("ordered_at").isNotNull())
    exact = (
        t["order_items"].join(orders, "order_id").groupBy(F.to_date("ordered_at").alias("sale_date"))
        .agg(F.count_distinct("item_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    got = sketches.approx_distinct_items_per_day(spark, data_dir(scale)).join(exact, "sale_date", "full")
    rows = got.collect()
    assert rows and all(r.distinct_items is not None and r.exact is not None for r in rows)
    assert all(abs(r.distinct_items - r.exact) <= 0.05 * r.exact for r in rows)
    assert all(r.lines == r.n for r in rows)


@pytest.mark.parametrize("scale", scale_dirs())
def test_tables_per_staff_exact_when_small(spark, scale):
    t = Tables(spark, data_dir(scale))
    cur = current_orders(t["guest_orders"], columns=("staff_id", "table_id"))
    exact = cur.groupBy("staff_id").agg(F.count_distinct("table_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = sketches.approx_tables_per_staff(spark, data_dir(scale)).join(exact, "staff_id", "full").collect()
    for r in rows:
        assert r.orders == r.n
        if r.exact < 20:
            assert r.tables == r.exact
        else:
            assert abs(r.tables - r.exact) <= 0.05 * r.exact


def _rank_ok(values, q, v, tolerance):
    """True when v's rank range among sorted values comes within tolerance*n of q*n."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = q * n
    return below - tolerance * n <= target <= at_or_below + tolerance * n


@pytest.mark.parametrize("scale", scale_dirs())
def test_order_value_quantiles_rank_error(spark, scale):
    t = Tables(spark, data_dir(scale))
    cur = current_orders(t["guest_orders"], columns=("ordered_at", "status", "total_amount"))
    paid = cur.where((F.col("status") == "Paid") & F.col("ordered_at").isNotNull() & F.col("total_amount").isNotNull())
    groups: dict = {}
    for r in paid.select(F.year("ordered_at").alias("y"), F.quarter("ordered_at").alias("q"), "total_amount").collect():
        groups.setdefault((r.y, r.q), []).append(r.total_amount)
    out = sketches.approx_order_value_quantiles(spark, data_dir(scale)).collect()
    assert {(r.year, r.quarter) for r in out} == set(groups)
    for r in out:
        vals = groups[(r.year, r.quarter)]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, 0.01)


@pytest.mark.parametrize("scale", scale_dirs())
def test_shift_length_percentiles_rank_error(spark, scale):
    t = Tables(spark, data_dir(scale))
    rows = (
        t["shifts"].where(F.col("end_time").isNotNull()).join(t["staff"].select("staff_id", "role"), "staff_id")
        .select("role", wrapped_hours().alias("h")).collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.role, []).append(r.h)
    out = sketches.approx_shift_length_percentiles(spark, data_dir(scale)).collect()
    assert {r.role for r in out} == set(groups)
    for r in out:
        vals = groups[r.role]
        assert r.shifts == len(vals)
        assert _rank_ok(vals, 0.5, r.p50, 0.01) and _rank_ok(vals, 0.9, r.p90, 0.01)


def _write_like(spark, rows, table, folder):
    """Write rows as a raw table; columns that they lack are NULL."""
    fields = SPECS[table].schema.fields
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    rows.select(*columns).write.parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("scale", scale_dirs())
def test_top_items_bounds(spark, scale):
    t = Tables(spark, data_dir(scale))
    orders = current_orders(t["guest_orders"], columns=("ordered_at",)).where(F.col("ordered_at").isNotNull())
    lines = t["order_items"].join(orders, "order_id").select(F.year("ordered_at").alias("y"), F.quarter("ordered_at").alias("q"), "item_id")
    counts: dict = {}
    totals: dict = {}
    for r in lines.groupBy("y", "q", "item_id").count().collect():
        counts[(r.y, r.q, r.item_id)] = r["count"]
        totals[(r.y, r.q)] = totals.get((r.y, r.q), 0) + r["count"]
    got = {(r.year, r.quarter, r.item_id): r.lines for r in sketches.approx_top_items(spark, data_dir(scale)).collect()}
    for key, c in counts.items():
        n = totals[key[:2]]
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got


@pytest.mark.parametrize("scale", scale_dirs())
def test_top_items_match_exact_sql(spark, scale):
    assert_same_rows(sketches.approx_top_items(spark, data_dir(scale)), duck(scale), sketches.APPROX_TOP_ITEMS_SQL)


def test_top_items_keep_their_bounds_with_fewer_places_than_items(spark, tmp_path):
    """Made-up lines: 40,000 items, 30 of which hold a third of all lines."""
    line = F.struct(
        (F.col("id") % 1000).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 30).otherwise(1000 + F.xxhash64("id") % 40_000).alias("item_id"),
    )
    lines = spark.range(300_000).select(line.alias("l")).select("l.*")
    noon = F.lit("2026-04-01 12:00:00").cast("timestamp_ntz")
    orders = spark.range(1000).select(F.col("id").alias("order_id"), noon.alias("ordered_at"), noon.alias("changed_at"))
    _write_like(spark, lines, "order_items", tmp_path)
    _write_like(spark, orders, "guest_orders", tmp_path)
    exact = {r.item_id: r["count"] for r in lines.groupBy("item_id").count().where("count >= 2700").collect()}
    found = {r.item_id: r.lines for r in sketches.approx_top_items(spark, str(tmp_path), tracked=3072).collect()}
    assert {k for k, n in exact.items() if n >= 3000} <= found.keys() <= exact.keys()
    assert len(found) == 10 and all(abs(n - exact[k]) <= 300 for k, n in found.items())


@pytest.mark.parametrize("scale", scale_dirs())
def test_item_pairs_match_brute_force(spark, scale):
    assert_same_rows(sketches.menu_item_pairs(spark, data_dir(scale)), duck(scale), sketches.MENU_ITEM_PAIRS_SQL)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    series = models.daily_orders(Tables(spark, data_dir("sf0.1"))["guest_orders"]).cache()
    last = series.agg(F.max("day")).first()[0]
    import datetime as dt

    cutoff = last - dt.timedelta(days=28)
    fc = models.forecast_daily(series, 28, cutoff=cutoff)
    actual = series.where(F.col("day") > F.lit(cutoff))
    joined = fc.join(actual, fc.forecast_date == actual.day).collect()
    assert len(joined) == 28
    history = [r.orders for r in series.where(F.col("day") <= F.lit(cutoff)).where(F.col("day") > F.lit(cutoff - dt.timedelta(days=56))).collect()]
    flat = sum(history) / len(history)
    mae = sum(abs(r.expected_orders - r.orders) for r in joined) / 28
    mae_flat = sum(abs(flat - r.orders) for r in joined) / 28
    assert mae < mae_flat
    assert all(r.low <= r.expected_orders <= r.high for r in joined)


def test_risk_model_is_no_worse_than_base_rate_on_held_out_orders(spark):
    import math

    frame = models.risk_frame(Tables(spark, data_dir("sf0.1"))).where(F.col("label").isNotNull()).cache()
    train, test = frame.randomSplit([0.8, 0.2], seed=7)
    model = models.train_risk_model(train)
    base = train.agg(F.avg("label")).first()[0]
    scored = models.score(model, test).select("label", "p_cancel").collect()
    eps = 1e-9

    def loss(p, y):
        return -(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)))

    model_loss = sum(loss(r.p_cancel, r.label) for r in scored) / len(scored)
    base_loss = sum(loss(base, r.label) for r in scored) / len(scored)
    assert model_loss < base_loss
    out = models.cancellation_risk(spark, data_dir("sf0.01"))
    assert out.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    assert set(r.status for r in out.select("status").distinct().collect()) <= {"Pending", "Served"}
