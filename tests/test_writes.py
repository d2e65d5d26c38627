"""Writes: no job overwrites its own input, paired tables are published
together, reruns are idempotent and blocked deletes change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brigade.operators.feed import first_lines
from brigade.plans import corrections, feed, menu
from brigade.plans.common import Tables
from brigade.plans.sales import order_line_totals
from brigade.sources.sinks import UnsafeWrite, publish_together, published_paths, write_table
from tests.compare import rows_of
from tests.conftest import data_dir


def _copy_tables(spark, names, dst):
    t = Tables(spark, data_dir("sf0.01"))
    for n in names:
        t[n].write.parquet(f"{dst}/{n}.parquet")


def test_refuses_to_overwrite_its_input(spark, tmp_path):
    src = str(tmp_path / "data")
    _copy_tables(spark, ["menu_items"], src)
    with pytest.raises(UnsafeWrite):
        corrections.mark_item_unavailable_into(spark, src, f"{src}/menu_items.parquet")
    target = str(tmp_path / "menu_next")
    corrections.mark_item_unavailable_into(spark, src, target)
    flagged = spark.read.parquet(target).where(F.col("name") == "House Flatbread").collect()
    assert flagged and all(r.is_available is False for r in flagged)
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{src}/menu_items.parquet").count()


def test_write_table_refuses_a_path_the_frame_reads(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    with pytest.raises(UnsafeWrite):
        write_table(spark.read.parquet(path).withColumn("x", F.lit(1)), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 3


def test_purge_publishes_both_tables_without_orphans(spark, tmp_path):
    root = str(tmp_path / "purged")
    corrections.purge_cancelled_orders_into(spark, data_dir("sf0.01"), root, "v1")
    paths = published_paths(spark, root)
    orders = spark.read.parquet(paths["orders"])
    lines = spark.read.parquet(paths["order_items"])
    assert orders.where(F.col("status") == "Cancelled").count() == 0
    deleted = corrections.purge_cancelled_orders(spark, data_dir("sf0.01"))
    gone = deleted.where(F.col("table_name") == "orders").select("order_id")
    assert lines.join(gone, "order_id", "left_semi").count() == 0
    cur = feed.current_orders(spark, data_dir("sf0.01"))
    assert orders.count() == cur.count() - gone.count()


def test_adding_the_house_item_twice_adds_nothing_the_second_time(spark, tmp_path):
    line_table = str(tmp_path / "lines")
    Tables(spark, data_dir("sf0.01"))["order_items"].write.parquet(line_table)
    first = corrections.add_item_into(spark, data_dir("sf0.01"), line_table)
    assert first == corrections.add_flatbread_to_pending(spark, data_dir("sf0.01")).count()
    assert corrections.add_item_into(spark, data_dir("sf0.01"), line_table) == 0


def test_blocked_offboarding_changes_nothing(spark, tmp_path):
    report = corrections.offboard_staff(spark, data_dir("sf0.01")).collect()
    root = str(tmp_path / "offboard")
    done = corrections.offboard_staff_into(spark, data_dir("sf0.01"), root, "v1")
    blocked = any(r.blocking_orders > 0 for r in report)
    assert done is (not blocked)
    assert (published_paths(spark, root) is None) is blocked


def test_offboarding_without_blockers_removes_staff_and_shifts(spark, tmp_path):
    import datetime as dt

    # Made-up staff: two dishwashers without orders and a server with one.
    src = tmp_path / "data"
    t = Tables(spark, data_dir("sf0.001"))
    staff = [(1, "A", "B", "Dishwasher", "p1", None, dt.date(2026, 2, 1)), (2, "C", "D", "Dishwasher", None, None, dt.date(2026, 2, 1)),
             (3, "E", "F", "Server", "p3", None, dt.date(2026, 2, 1))]
    spark.createDataFrame(staff, "staff_id bigint, first_name string, last_name string, role string, phone string, salary decimal(10,2), hire_date date").write.parquet(str(src / "staff.parquet"))
    shifts = [(10, 1, dt.date(2026, 3, 1), 0, 3600 * 10**6), (11, 2, dt.date(2026, 3, 1), 0, None), (12, 3, dt.date(2026, 3, 1), 0, 10**6)]
    spark.createDataFrame(shifts, t["shifts"].schema).write.parquet(str(src / "shifts.parquet"))
    ts = dt.datetime(2026, 3, 1, 12)
    spark.createDataFrame([(100, 1, 3, ts, "Paid", None, ts, ts)], t["guest_orders"].schema).write.parquet(str(src / "guest_orders.parquet"))
    report = {r.staff_id: (r.shifts_deleted, r.blocking_orders, r.deleted) for r in corrections.offboard_staff(spark, str(src)).collect()}
    assert report == {1: (1, 0, True), 2: (1, 0, True)}
    root = str(tmp_path / "offboard")
    assert corrections.offboard_staff_into(spark, str(src), root, "v1")
    paths = published_paths(spark, root)
    assert [r.staff_id for r in spark.read.parquet(paths["staff"]).collect()] == [3]
    assert [r.shift_id for r in spark.read.parquet(paths["shifts"]).collect()] == [12]
    assert corrections.offboard_staff_into(spark, str(src), str(tmp_path / "blocked"), "v1", role="Server") is False


def test_patched_menu_is_written_and_audited(spark, tmp_path):
    target = str(tmp_path / "menu")
    violations = menu.apply_menu_patches_into(spark, data_dir("sf0.01"), target)
    written = spark.read.parquet(target)
    assert rows_of(map(tuple, written.collect())) == rows_of(map(tuple, menu.apply_menu_patches(spark, data_dir("sf0.01")).collect()))
    negative = written.where(F.col("price") < 0).count()
    found = violations.where(F.col("detail") == "chk_menu_item_price").count()
    assert found == negative


def test_published_orders_read_back_the_same(spark, tmp_path):
    target = str(tmp_path / "orders")
    back = feed.publish_current_orders(spark, data_dir("sf0.01"), target)
    rows = feed.publish_current_orders(spark, data_dir("sf0.01"))
    assert rows_of(map(tuple, back.collect())) == rows_of(map(tuple, rows.collect()))
    with pytest.raises(Exception):
        feed.publish_current_orders(spark, data_dir("sf0.01"), target)


def test_added_lines_are_read_back_with_quantity_and_total(spark, tmp_path):
    line_table = str(tmp_path / "lines")
    Tables(spark, data_dir("sf0.01"))["order_items"].write.parquet(line_table)
    new = corrections.add_flatbread_to_pending(spark, data_dir("sf0.01"))
    want = rows_of(new.select("order_id", "item_id", "quantity", "line_total").collect())
    assert corrections.add_item_into(spark, data_dir("sf0.01"), line_table) == sum(want.values())
    stored = first_lines(spark.read.parquet(line_table)).join(new.select("order_id", "item_id"), ["order_id", "item_id"], "left_semi")
    assert rows_of(stored.select("order_id", "item_id", "quantity", "line_total").collect()) == want


def test_sums_keep_lines_that_are_too_large_for_money(spark):
    entered = dt.datetime(2026, 3, 1)
    rows = [(1, 1, 50, Decimal("9000000.00"), entered), (1, 2, 1, Decimal("2.50"), entered)]
    lines = spark.createDataFrame(rows, "order_id bigint, item_id bigint, quantity int, unit_price decimal(10,2), received_at timestamp_ntz")
    assert order_line_totals(first_lines(lines)).first().line_sum == Decimal("450000002.50")


def test_latest_version_is_the_one_committed_last(spark, tmp_path):
    for version in ("v9", "v10"):
        publish_together(spark, str(tmp_path), {"t": spark.range(1)}, version)
    assert published_paths(spark, str(tmp_path))["t"].endswith("/v10/t")


def test_merging_the_same_feed_again_changes_nothing(spark, tmp_path):
    tables = [feed.merge_orders_into(spark, data_dir("sf0.01"), str(tmp_path), version) for version in ("first", "second")]
    first, second = (rows_of(map(tuple, spark.read.parquet(path).collect())) for path in tables)
    assert first == second == rows_of(map(tuple, feed.current_orders(spark, data_dir("sf0.01")).drop("changes").collect()))


def test_recomputed_totals_are_written_with_their_orders(spark, tmp_path):
    target = str(tmp_path / "orders")
    corrections.recompute_unpaid_totals_into(spark, data_dir("sf0.01"), target)
    want = corrections.recompute_unpaid_totals(spark, data_dir("sf0.01")).select("order_id", "total_amount")
    stored = spark.read.parquet(target)
    assert rows_of(map(tuple, stored.select("order_id", "total_amount").collect())) == rows_of(map(tuple, want.collect()))
    again = corrections.build_recompute_totals(stored, Tables(spark, data_dir("sf0.01"))["order_items"])
    assert again.where(~F.col("old_total").eqNullSafe(F.col("total_amount"))).isEmpty()


def test_unavailable_items_go_only_when_no_line_names_them(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    assert not corrections.retire_unavailable_items_into(spark, data_dir("sf0.01"), str(tmp_path / "blocked"))
    t["menu_items"].write.parquet(str(tmp_path / "free" / "menu_items.parquet"))
    t["order_items"].limit(0).write.parquet(str(tmp_path / "free" / "order_items.parquet"))
    assert corrections.retire_unavailable_items_into(spark, str(tmp_path / "free"), str(tmp_path / "menu"))
    left = spark.read.parquet(str(tmp_path / "menu"))
    assert left.where(~F.col("is_available")).isEmpty() and left.where("is_available is null").count() > 0
