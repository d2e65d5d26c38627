"""Order jobs against their SQL, and their writes: merges resume after any day,
the archive moves every row once, and a history that grows equals a rebuilt one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brigade.operators.feed import distinct_line_keys
from brigade.plans import feed, loads, order_store, shifts
from brigade.plans.common import Tables
from brigade.sources.sinks import latest_version, published_paths
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, duck, scale_dirs

JOBS = [
    (order_store.upsert_order_batch, order_store.UPSERT_ORDER_BATCH_SQL),
    (order_store.archive_closed_orders, order_store.ARCHIVE_CLOSED_ORDERS_SQL),
    (order_store.order_state_history, order_store.ORDER_STATE_HISTORY_SQL),
    (order_store.sales_restatement, order_store.SALES_RESTATEMENT_SQL),
    (shifts.sales_per_labor_hour, shifts.SALES_PER_LABOR_HOUR_SQL),
]


@pytest.mark.parametrize("scale", scale_dirs())
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, scale, job, sql):
    assert assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


def test_merges_resume_after_any_day(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path / "orders")
    log = None
    for through in (dt.date(2026, 3, 3), dt.date(2026, 8, 20), None):
        part = order_store.merge_order_batches(spark, source, root, through)
        log = part if log is None else log.unionByName(part)
    assert rows_of(log.collect()) == rows_of(order_store.upsert_order_batch(spark, source).collect())
    stored = spark.read.parquet(published_paths(spark, root)["orders"])
    assert rows_of(stored.collect()) == rows_of(feed.current_orders(spark, source).drop("changes").collect())
    version = latest_version(spark, root)
    assert order_store.merge_order_batches(spark, source, root) is None and latest_version(spark, root) == version


def test_archiving_moves_every_row_once(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path / "store")
    early = order_store.archive_closed_orders_into(spark, source, root, "v1", dt.date(2026, 5, 1))
    late = order_store.archive_closed_orders_into(spark, source, root, "v2")
    version = latest_version(spark, root)
    again = order_store.archive_closed_orders_into(spark, source, root, "v3")
    assert again.where("archived_orders > 0").isEmpty() and latest_version(spark, root) == version
    moved = early.unionByName(late).agg(F.sum("archived_orders"), F.sum("archived_lines"), F.sum("paid_total")).first()
    assert tuple(moved) == tuple(order_store.archive_closed_orders(spark, source).agg(F.sum("archived_orders"), F.sum("archived_lines"), F.sum("paid_total")).first())

    working = {t: spark.read.parquet(path) for t, path in published_paths(spark, root).items() if not t.startswith("archived")}
    archive = {t: order_store.read_archive(spark, root, f"archived_{t}") for t in working}
    orders = working["orders"].select("order_id").unionByName(archive["orders"].select("order_id"))
    assert rows_of(orders.collect()) == rows_of(feed.current_orders(spark, source).select("order_id").collect())
    lines = [frame.select("order_id", "item_id") for frame in (working["order_items"], archive["order_items"])]
    assert rows_of(lines[0].unionByName(lines[1]).collect()) == rows_of(distinct_line_keys(Tables(spark, source)["order_items"]).collect())
    assert archive["order_items"].join(archive["orders"], "order_id", "left_anti").isEmpty()
    assert working["order_items"].join(archive["orders"], "order_id", "left_semi").isEmpty()


def test_a_history_that_grows_equals_a_rebuilt_one(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path / "history")
    for through in (dt.date(2026, 2, 10), dt.date(2026, 7, 1), dt.date(2027, 3, 1)):
        path = order_store.extend_order_history(spark, source, root, through)
    assert rows_of(spark.read.parquet(path).collect()) == rows_of(order_store.order_state_history(spark, source).collect())
    assert order_store.extend_order_history(spark, source, root, dt.date(2026, 7, 1)) == path


def test_overlapping_and_replayed_shifts_add_no_time(spark):
    hour = 3_600_000_000
    # Made-up shifts: 8-12, 10-14 and 9-11 of one day, a replay, and 22-02 overnight.
    times = [(8, 12), (10, 14), (9, 11), (8, 12), (22, 2)]
    rows = [(i, 1, dt.date(2026, 3, 1), s * hour, e * hour) for i, (s, e) in enumerate(times)]
    table = spark.createDataFrame(rows, "shift_id bigint, staff_id bigint, shift_date date, start_time bigint, end_time bigint")
    assert {r.work_date.day: r.worked // hour for r in shifts.worked_time(table).collect()} == {1: 8, 2: 2}


def test_an_order_batch_loads_whole_or_not_at_all(spark, tmp_path):
    tables = spark.createDataFrame([(1, 10), (2, 20), (3, 20)], "table_id bigint, table_number int")
    staff = spark.createDataFrame([(7, "555-1"), (8, None)], "staff_id bigint, phone string")  # made-up numbers
    schema = "source_id bigint, table_number int, phone string, total_amount decimal(10,2)"
    good = spark.createDataFrame([(5, 10, "555-1", Decimal("9.50")), (3, 10, "555-1", None)], schema)
    bad = spark.createDataFrame([(1, 20, "555-1", None), (2, 10, None, None), (4, 10, "555-1", None)], schema)
    root, noon = str(tmp_path / "orders"), dt.datetime(2026, 5, 5, 12)
    assert loads.append_order_batch(good, tables, staff, root, "v1", noon)[1]
    out, ok = loads.append_order_batch(bad, tables, staff, root, "v2", noon)
    assert not ok and {r.source_id: (r.order_id, r.reason, r.batch_ok) for r in out.collect()} == {
        1: (None, "ambiguous", False), 2: (None, "not_null", False), 4: (3, None, False),
    }
    loads.append_order_batch(good, tables, staff, root, "v3", noon)
    stored = spark.read.parquet(published_paths(spark, root)["orders"]).orderBy("order_id").collect()
    assert [tuple(r) for r in stored] == [
        (n, 1, 7, noon, "Pending", total) for n, total in enumerate([None, Decimal("9.50")] * 2, 1)
    ]
