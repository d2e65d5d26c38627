"""The nightly run: step order, gating of the publish, and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brigade.operators.feed import current_orders
from brigade.plans import corrections
from brigade.plans.common import Tables
from brigade.plans.nightly import STEPS, RunStopped, _step_recompute, nightly_run, step_tables
from brigade.sources.sinks import published_paths
from tests.compare import rows_of
from tests.conftest import data_dir

CLOCK = dt.datetime(2026, 12, 31, 23, 0)


def test_dirty_batches_block_the_publish(spark, tmp_path):
    root = str(tmp_path / "run")
    report = nightly_run(spark, data_dir("sf0.001"), root, clock=CLOCK)
    rows = {r.step: r for r in report.collect()}
    assert [r.step for r in sorted(report.collect(), key=lambda r: r.step_no)] == [s for s, _ in STEPS] + ["publish"]
    assert rows["load_dining_tables"].passed is False or rows["load_staff"].passed is False
    assert rows["publish"].passed is False
    assert published_paths(spark, f"{root}/published") is None


def test_restart_ends_with_the_same_tables_and_runs_each_step_once(spark, tmp_path):
    straight = str(tmp_path / "straight")
    nightly_run(spark, data_dir("sf0.001"), straight, clock=CLOCK)
    resumed = str(tmp_path / "resumed")
    try:
        nightly_run(spark, data_dir("sf0.001"), resumed, clock=CLOCK, stop_after="load_line_intake")
        raise AssertionError("the run should have stopped")
    except RunStopped:
        pass
    report = nightly_run(spark, data_dir("sf0.001"), resumed, clock=CLOCK)
    attempts = {r.step: r.attempt for r in report.collect()}
    assert attempts["load_line_intake"] == 1 and attempts["add_house_item_to_pending"] == 2
    a, b = step_tables(spark, straight), step_tables(spark, resumed)
    assert set(a) == set(b)
    for name in a:
        assert rows_of(map(tuple, a[name].collect())) == rows_of(map(tuple, b[name].collect())), name


def test_clean_data_is_published(spark, tmp_path):
    # Made-up clean tables: one table, one employee, one category, one item,
    # one order with one line, and empty intake batches.
    src = tmp_path / "clean"
    t = Tables(spark, data_dir("sf0.001"))
    mk = spark.createDataFrame
    mk([(1, 101, 4, "Available", True)], t["dining_tables"].schema).write.parquet(str(src / "dining_tables.parquet"))
    mk([(1, "Ann", "Lee", "Server", "tel-1", None, dt.date(2026, 3, 1))], "staff_id bigint, first_name string, last_name string, role string, phone string, salary string, hire_date date").withColumn(
        "salary", F.lit("100.00").cast("decimal(10,2)")).select(*t["staff"].columns).write.parquet(str(src / "staff.parquet"))
    t["categories"].write.parquet(str(src / "categories.parquet"))
    mk([(1, 1, "House Flatbread", None, True, 300)], "item_id bigint, category_id int, name string, price string, is_available boolean, calories int").withColumn(
        "price", F.lit("4.00").cast("decimal(10,2)")).write.parquet(str(src / "menu_items.parquet"))
    mk([(1, 1, dt.date(2026, 6, 1), 8 * 3600 * 10**6, 16 * 3600 * 10**6)], t["shifts"].schema).write.parquet(str(src / "shifts.parquet"))
    ts = dt.datetime(2026, 6, 1, 12, 0)
    mk([(1, 1, 1, ts, "Pending", None, ts, ts)], t["guest_orders"].schema).write.parquet(str(src / "guest_orders.parquet"))
    mk([], t["order_items"].schema).write.parquet(str(src / "order_items.parquet"))
    mk([], t["staff_intake"].schema).write.parquet(str(src / "staff_intake.parquet"))
    mk([], t["line_intake"].schema).write.parquet(str(src / "line_intake.parquet"))
    root = str(tmp_path / "run")
    report = nightly_run(spark, str(src), root, clock=CLOCK)
    assert all(r.passed for r in report.collect()), report.collect()
    paths = published_paths(spark, f"{root}/published")
    lines = spark.read.parquet(paths["order_items"]).collect()
    assert [(r.order_id, r.item_id, r.quantity) for r in lines] == [(1, 1, 2)]
    orders = spark.read.parquet(paths["orders"]).collect()
    assert [str(r.total_amount) for r in orders] == ["8.00"]
    menu = spark.read.parquet(paths["menu_items"]).collect()
    assert [r.is_available for r in menu] == [False]


def test_cascade_closure_follows_relations(spark):
    t = Tables(spark, data_dir("sf0.01")).subset(*corrections.CLOSURE_TABLES)
    deleted, blockers = corrections.plan_delete(t, "staff", F.col("role") == "Dishwasher")
    summary = {(r.table_name, r.effect): r.rows for r in corrections.delete_summary(deleted, blockers).collect()}
    dish = t["staff"].where(F.col("role") == "Dishwasher").select("staff_id")
    assert summary[("staff", "delete")] == dish.count()
    assert summary[("shifts", "delete")] == t["shifts"].join(dish, "staff_id", "left_semi").count()
    cur = current_orders(t["guest_orders"])
    assert summary[("guest_orders", "blocks")] == cur.join(dish, "staff_id", "left_semi").count()
    orders = cur.where(F.col("status") == "Cancelled")
    deleted, blockers = corrections.plan_delete(t, "guest_orders", F.col("status") == "Cancelled")
    assert blockers == {}
    after = corrections.apply_delete(t, deleted, blockers)
    gone = orders.select("order_id").distinct()
    assert after["guest_orders"].join(gone, "order_id", "left_semi").count() == 0
    assert after["order_items"].join(gone, "order_id", "left_semi").count() == 0
    assert after["order_items"].count() == t["order_items"].join(gone, "order_id", "left_anti").count()


def test_corrections_reduce_loaded_tables_no_further(spark):
    """The run's orders and lines hold one row per key, so totals need one join."""
    orders = spark.sql(
        "select o order_id, 1L table_id, 1L staff_id, timestamp_ntz'2026-01-01' ordered_at, s status, "
        "9.99BD total_amount, timestamp_ntz'2026-01-01' changed_at "
        "from values (1L, 'Pending'), (2L, 'Paid'), (3L, 'Served'), (4L, null) v(o, s)"
    )
    lines = spark.sql(
        "select o order_id, i item_id, q quantity, p unit_price, timestamp_ntz'2026-01-01' received_at "
        "from values (1L, 1L, 2, 1.50BD), (1L, 2L, 1, 2.25BD), (2L, 1L, 1, 1.50BD) v(o, i, q, p)"
    )
    done = _step_recompute(None, {"orders": orders, "order_items": lines}, None).tables["orders"]
    assert {r.order_id: str(r.total_amount) for r in done.collect()} == {1: "5.25", 2: "9.99", 3: "0.00", 4: "9.99"}
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "max_by" not in plan
