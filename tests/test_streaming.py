"""Streaming jobs: the final state after all rows arrived equals the batch
job, also when the rows arrive over several micro-batches and when the
stream is stopped and restarted with more files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.plans import feed, menu, sales
from brigade.plans.common import Tables
from brigade.streaming import menu as smenu
from brigade.streaming import orders as sorders
from brigade.streaming.runner import ChangeLog
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, duck


def _same(a: DataFrame, b: DataFrame) -> None:
    assert list(a.columns) == list(b.columns)
    assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())


def _split_by_day(spark, src: str, dst: str, table: str, column: str, days: list[tuple[str, str]]) -> None:
    """Copy a table into several files by ranges of ``column``, one per
    arrival period, so that a stream reads them as separate micro-batches."""
    df = Tables(spark, src)[table]
    for i, (lo, hi) in enumerate(days):
        part = df.where((F.col(column) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(column) < F.lit(hi).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(f"{dst}/{table}.parquet")


PERIODS = [("1900-01-01", "2026-04-01"), ("2026-04-01", "2026-08-01"), ("2026-08-01", "2100-01-01")]


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("stream_src"))
    for table in ("guest_orders", "order_items"):
        _split_by_day(spark, data_dir("sf0.01"), dst, table, "received_at", PERIODS)
    patches = Tables(spark, data_dir("sf0.01"))["menu_patches"]
    for lo, hi in ((0, 100), (100, 200), (200, 10**12)):
        patches.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(f"{dst}/menu_patches.parquet")
    return dst


def test_current_orders_over_several_batches_and_restart(spark, split_source, tmp_path):
    root = str(tmp_path / "state")
    first = sorders.keep_current_orders(spark, split_source, root, max_files_per_trigger=1)
    _same(first, feed.current_orders(spark, data_dir("sf0.01")))
    again = sorders.keep_current_orders(spark, split_source, root, max_files_per_trigger=1)
    _same(again, feed.current_orders(spark, data_dir("sf0.01")))


def test_a_compacted_log_is_read_from_its_snapshot(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"))
    kept = (["k"], ["v"], "k bigint, v bigint")
    newest: dict = {}

    def write(epoch, keys):
        log.write(spark.createDataFrame([(k, 100 * epoch + k) for k in keys], kept[2]), epoch)
        newest.update({k: 100 * epoch + k for k in keys})
        log.compact(*kept)
        assert {r.k: r.v for r in log.latest(*kept).collect()} == newest

    log.compact(*kept)
    assert log.latest(*kept).isEmpty()
    write(0, range(10))  # one epoch is as small as its snapshot would be
    assert log._last_snapshot() is None
    write(1, range(5, 12))
    assert log._last_snapshot().asDict() == {"upto": 1, "n": 12}
    write(2, [3])
    write(3, [3, 4])
    assert log._last_snapshot().upto == 1  # a short log isn't worth a new one
    write(4, range(11))
    assert log._last_snapshot().asDict() == {"upto": 4, "n": 12}
    # Without the epochs that the snapshot covers, the table is still whole.
    log.read = lambda schema=None: ChangeLog.read(log, schema).where("epoch > 4")
    assert {r.k: r.v for r in log.latest(*kept).collect()} == newest


def test_registered_current_orders(spark):
    _same(sorders.stream_current_orders(spark, data_dir("sf0.001")), feed.current_orders(spark, data_dir("sf0.001")))


def test_quarter_detail_stream(spark, split_source, tmp_path):
    got = sorders.keep_quarter_sales_detail(spark, split_source, data_dir("sf0.01"), str(tmp_path / "q"), max_files_per_trigger=1)
    _same(got, sales.quarter_sales_detail(spark, data_dir("sf0.01")))


def test_paid_windows_stream(spark, split_source, tmp_path):
    got = sorders.keep_paid_revenue_windows(spark, split_source, str(tmp_path / "w"), max_files_per_trigger=1)
    assert_same_rows(got, duck("sf0.01"), sorders.STREAM_PAID_REVENUE_15MIN_SQL)
    late = spark.read.parquet(str(tmp_path / "w" / "quarantine"))
    assert late.count() > 0


def test_first_paid_changes_survive_odd_rows_batches_and_restarts(spark, tmp_path):
    """Made-up changes: an order's first Paid change counts once, in its window."""
    source, root = str(tmp_path / "data"), str(tmp_path / "root")
    schema = Tables(spark, data_dir("sf0.001"))["guest_orders"].schema
    start = dt.datetime(2026, 1, 1, 12)

    def arrive(*changes):
        rows = []
        for order, hours, delay, status, amount in changes:
            changed = None if hours is None else start + dt.timedelta(hours=hours)
            received = None if delay is None else (changed or start) + dt.timedelta(hours=delay)
            known = dict(order_id=order, status=status, total_amount=amount and Decimal(amount), changed_at=changed, received_at=received)
            rows.append(tuple(known.get(f.name) for f in schema))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{source}/guest_orders.parquet")

    def windows(final):
        found = sorders.keep_paid_revenue_windows(spark, source, root, final)
        return sorted((int((r.window_start - start).total_seconds() // 3600), r.paid_orders, str(r.revenue)) for r in found.collect())

    arrive(
        (1, 1, 0, "Paid", "5.00"), (1, 1, 0, "Paid", "5.00"), (1, 30, 0, "Paid", "6.00"),  # a replay and a later change
        (2, 1, 3, "Paid", "7.00"), (2, 2, 1, "Paid", None),  # a late change, then one without an amount
        (None, 3, 0, "Paid", "8.00"), (3, 3, 0, None, "9.00"), (4, None, 0, "Paid", "9.00"), (5, 3, None, "Paid", "9.00"),
    )
    first = [(1, 1, "5.00"), (2, 1, "0.00"), (3, 1, "8.00")]
    assert windows(final=False) == first
    arrive((1, 100, 0, "Paid", "6.00"), (6, 40, 0, "Paid", "1.00"), (7, 99, 0, "Pending", "1.00"))
    assert windows(final=False) == [*first, (40, 1, "1.00")]
    arrive((8, 101, 0, "Paid", "2.00"))
    assert windows(final=True) == [*first, (40, 1, "1.00"), (101, 1, "2.00")]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_paid_changes_take_a_file_for_each_task_and_no_sort(spark, tmp_path):
    sorders.keep_paid_revenue_windows(spark, data_dir("sf0.01"), str(tmp_path / "w"))
    files = list((tmp_path / "w" / "contributions").rglob("*.parquet"))
    assert 0 < len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = sorders.first_paid_updates(Tables(spark, data_dir("sf0.001"))["guest_orders"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_line_checks_stream(spark, split_source, tmp_path):
    got = sorders.keep_line_checks(spark, split_source, str(tmp_path / "l"), max_files_per_trigger=1)
    assert_same_rows(got, duck("sf0.01"), sorders.STREAM_LINE_CHECKS_SQL)


def test_repeated_lines_are_told_apart_across_batches_and_restarts(spark, tmp_path):
    source, root = str(tmp_path / "data"), str(tmp_path / "root")
    schema = Tables(spark, data_dir("sf0.001"))["order_items"].schema

    def arrive(*lines):
        rows = [dict(order_id=o, item_id=i, quantity=q, unit_price=p, received_at=dt.datetime(2026, 1, day)) for o, i, q, p, day in lines]
        spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{source}/order_items.parquet")
        checked = sorders.keep_line_checks(spark, source, root)
        return sorted(((r.order_id, r.item_id, r.received_at.day, r.reason) for r in checked.collect()), key=str)

    price = Decimal("2.50")
    first = [(1, 1, 1, None), (1, 1, 2, "repeat_key"), (1, 2, 1, "quantity")]
    assert arrive((1, 1, 3, price, 1), (1, 1, 3, price, 1), (1, 1, 4, price, 2), (1, 2, 0, price, 1)) == first
    # The replay of a line adds nothing, and a key stays known.
    later = arrive((1, 1, 3, price, 1), (1, 2, 5, price, 3), (2, 1, 1, None, 3))
    assert later == sorted([*first, (1, 2, 3, "repeat_key"), (2, 1, 3, "not_null")], key=str)


def test_line_checks_keep_no_lines_in_state_stores(spark, split_source, tmp_path):
    sorders.keep_line_checks(spark, split_source, str(tmp_path / "l"))
    assert (tmp_path / "l" / "_checkpoints" / "lines" / "offsets").exists()
    assert not (tmp_path / "l" / "_checkpoints" / "lines" / "state").exists()


def test_line_checks_run_without_python(spark):
    arrivals = sorders.line_arrivals(Tables(spark, data_dir("sf0.001"))["order_items"])
    plan = sorders.checked_lines(arrivals)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_menu_patch_stream(spark, split_source, tmp_path):
    root = str(tmp_path / "m")
    got = smenu.keep_patched_menu(spark, split_source, data_dir("sf0.01"), root, max_files_per_trigger=1)
    _same(got, menu.apply_menu_patches(spark, data_dir("sf0.01")))
    outcomes = spark.read.parquet(f"{root}/outcomes").drop("epoch")
    _same(outcomes.select("seq", "item_id", "column_name", "outcome"), menu.menu_patch_outcomes(spark, data_dir("sf0.01")))


def test_patches_that_arrive_late_are_applied(spark, tmp_path):
    source, root = str(tmp_path / "data"), str(tmp_path / "root")
    patches = Tables(spark, data_dir("sf0.01"))["menu_patches"]
    half = patches.agg(F.percentile_approx("seq", 0.5)).first()[0]
    for later_first in (F.col("seq") > half, F.col("seq") <= half):
        patches.where(later_first).write.mode("append").parquet(f"{source}/menu_patches.parquet")
        patched = smenu.keep_patched_menu(spark, source, data_dir("sf0.01"), root)
    _same(patched, menu.apply_menu_patches(spark, data_dir("sf0.01")))
