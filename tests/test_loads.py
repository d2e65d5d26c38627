"""Batch loads: outcomes against DuckDB statements, gated writes, replays and ids."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brigade.operators.keys import assign_dense_ids
from brigade.model import SPECS
from brigade.plans import loads
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck, scale_dirs

CASES = [
    (loads.load_dining_tables, loads.LOAD_DINING_TABLES_SQL),
    (loads.load_staff, loads.LOAD_STAFF_SQL),
    (loads.load_menu_items, loads.LOAD_MENU_ITEMS_SQL),
    (loads.load_shifts, loads.LOAD_SHIFTS_SQL),
    (loads.load_order_lines, loads.LOAD_ORDER_LINES_SQL),
    (loads.load_staff_intake, loads.LOAD_STAFF_INTAKE_SQL),
    (loads.load_line_intake, loads.LOAD_LINE_INTAKE_SQL),
    (loads.incremental_line_load, loads.INCREMENTAL_LINE_LOAD_SQL),
    (loads.load_rejections, loads.LOAD_REJECTIONS_SQL),
    (loads.intake_batch_report, loads.INTAKE_BATCH_REPORT_SQL),
]


@pytest.mark.parametrize("scale", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


def test_intake_report_adds_up(spark):
    report = loads.intake_batch_report(spark, data_dir("sf0.01"))
    bad = report.where(F.col("rows") != F.col("inserted") + F.col("skipped") + F.col("rejected"))
    assert bad.count() == 0
    per_source = {r.source: r.total for r in report.groupBy("source").agg(F.sum("rows").alias("total")).collect()}
    assert per_source == {"staff_intake": 300, "line_intake": 1500}


def test_rejected_batch_writes_nothing(spark, tmp_path):
    target = str(tmp_path / "tables")
    out, ok = loads.load_dining_tables_into(spark, data_dir("sf0.01"), target)
    assert ok is False
    assert out.where(F.col("outcome") == "rejected").count() > 0
    assert not (tmp_path / "tables").exists()


def test_clean_batch_is_written_with_nulls_kept(spark, tmp_path):
    # Made-up seating rows for the test: one NULL status and one NULL window flag.
    rows = [(1, 101, 2, None, True), (2, 102, 4, "Available", None)]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, "table_id bigint, table_number int, capacity int, status string, is_window_seat boolean").write.parquet(
        str(folder / "dining_tables.parquet")
    )
    target = str(tmp_path / "out")
    out, ok = loads.load_dining_tables_into(spark, str(folder), target)
    assert ok is True
    written = {r.table_id: (r.status, r.is_window_seat) for r in spark.read.parquet(target).collect()}
    assert written == {1: (None, True), 2: ("Available", None)}


def test_order_line_replay_adds_nothing(spark, tmp_path):
    # Made-up clean lines: a key entered twice keeps its first entry.
    folder = tmp_path / "data"
    spark.createDataFrame(
        [(1, 10, 2, "5.00", dt.datetime(2026, 1, 1)), (1, 10, 3, "5.00", dt.datetime(2026, 1, 2)), (2, 10, 1, "5.00", dt.datetime(2026, 1, 1))],
        "order_id bigint, item_id bigint, quantity int, unit_price string, received_at timestamp_ntz",
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)")).write.parquet(str(folder / "order_items.parquet"))
    spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2026, 1, 1), "Paid", None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)),
         (2, 1, 1, dt.datetime(2026, 1, 1), "Paid", None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
        "order_id bigint, table_id bigint, staff_id bigint, ordered_at timestamp_ntz, status string, total_amount decimal(10,2), changed_at timestamp_ntz, received_at timestamp_ntz",
    ).write.parquet(str(folder / "guest_orders.parquet"))
    spark.createDataFrame(
        [(10, 1, "Dish", None, True, None)],
        "item_id bigint, category_id int, name string, price decimal(10,2), is_available boolean, calories int",
    ).write.parquet(str(folder / "menu_items.parquet"))
    target = str(tmp_path / "lines")
    out, ok = loads.load_order_lines_into(spark, str(folder), target)
    assert ok
    assert {(r.order_id, r.quantity) for r in spark.read.parquet(target).collect()} == {(1, 2), (2, 1)}
    loads.load_order_lines_into(spark, str(folder), target)
    assert spark.read.parquet(target).count() == 2


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    one = assign_dense_ids(df.coalesce(1), ["k"], "new_id", 100, num_partitions=1)
    many = assign_dense_ids(df.repartition(8), ["k"], "new_id", 100, num_partitions=8)
    a = sorted((r.k, r.new_id) for r in one.collect())
    b = sorted((r.k, r.new_id) for r in many.collect())
    assert a == b
    assert [i for _, i in a] == list(range(101, 5101))


def test_staff_intake_appends_only_when_clean(spark, tmp_path):
    staff_path = str(tmp_path / "staff")
    loads.Tables(spark, data_dir("sf0.01"))["staff"].write.parquet(staff_path)
    added, ok = loads.load_staff_intake_into(spark, data_dir("sf0.01"), staff_path, str(tmp_path / "staff_next"))
    assert ok is False
    assert not (tmp_path / "staff_next").exists()


def test_incremental_run_matches_report_and_resumes(spark, tmp_path):
    # Made-up lines over four arrival days: a key re-entered on a later day,
    # an identical replay, and a key whose first entry arrives late.
    day = lambda d, h=12: dt.datetime(2026, 3, d, h)
    rows = [
        (1, 10, 1, "5.00", day(1)), (1, 10, 1, "5.00", day(1)), (1, 11, 2, "6.00", day(1, 9)),
        (1, 10, 4, "5.00", day(2)), (2, 10, 1, None, day(2)), (3, 12, 0, "1.00", day(3)),
        (2, 10, 2, "5.00", day(4)), (4, 13, 1, "2.00", day(4)), (4, 13, 1, "2.00", day(4, 13)),
    ]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, "order_id bigint, item_id bigint, quantity int, unit_price string, received_at timestamp_ntz").withColumn(
        "unit_price", F.col("unit_price").cast("decimal(10,2)")
    ).write.parquet(str(folder / "order_items.parquet"))
    target = str(tmp_path / "inc")
    report = loads.run_incremental_line_load(spark, str(folder), target)
    expected = loads.incremental_line_load(spark, str(folder))
    got = sorted(map(tuple, report.collect()))
    assert got == sorted(map(tuple, expected.collect()))
    assert [(r[1], r[2], r[3]) for r in got] == [(3, 2, 0), (2, 1, 1), (1, 1, 0), (3, 1, 1)]
    again = loads.run_incremental_line_load(spark, str(folder), target)
    assert sorted(map(tuple, again.collect())) == got
    assert spark.read.parquet(f"{target}/lines").count() == 5


def test_incremental_run_cut_off_before_its_record_reports_the_same(spark, tmp_path):
    entered = [dt.datetime(2026, 3, d, 12) for d in (1, 2)]
    rows = [(1, 10, 1, Decimal(5), entered[0]), (1, 10, 1, Decimal(5), entered[1]), (2, 10, 1, Decimal(5), entered[1])]
    spark.createDataFrame(rows, SPECS["order_items"].schema).write.parquet(str(tmp_path / "data" / "order_items.parquet"))
    whole, cut = str(tmp_path / "whole"), tmp_path / "cut"
    want = sorted(map(tuple, loads.run_incremental_line_load(spark, str(tmp_path / "data"), whole).collect()))
    shutil.copytree(f"{whole}/lines", cut / "lines")  # all lines written, no progress recorded
    got = loads.run_incremental_line_load(spark, str(tmp_path / "data"), str(cut))
    assert sorted(map(tuple, got.collect())) == want
    assert spark.read.parquet(f"{cut}/lines").count() == 2
