"""Sales reports against DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brigade.model import SPECS
from brigade.operators import feed
from brigade.plans import sales
from tests.compare import assert_same_rows, explain_text
from tests.conftest import data_dir, duck, scale_dirs

CASES = [
    (sales.quarter_sales_detail, sales.QUARTER_SALES_DETAIL_SQL),
    (sales.reconcile_totals, sales.RECONCILE_TOTALS_SQL),
    (sales.order_line_sums, sales.ORDER_LINE_SUMS_SQL),
    (sales.daily_sales_by_category, sales.DAILY_SALES_BY_CATEGORY_SQL),
    (sales.quarterly_category_sales, sales.QUARTERLY_CATEGORY_SALES_SQL),
    (sales.staff_sales_ranking, sales.STAFF_SALES_RANKING_SQL),
    (sales.top_menu_items, sales.TOP_MENU_ITEMS_SQL),
    (sales.table_utilization, sales.TABLE_UTILIZATION_SQL),
    (sales.hourly_order_load, sales.HOURLY_ORDER_LOAD_SQL),
    (sales.revenue_running_total, sales.REVENUE_RUNNING_TOTAL_SQL),
    (sales.sales_rollup, sales.SALES_ROLLUP_SQL),
    (sales.order_status_mix, sales.ORDER_STATUS_MIX_SQL),
    (sales.cancellation_rate_by_staff, sales.CANCELLATION_RATE_BY_STAFF_SQL),
    (sales.staff_without_shifts, sales.STAFF_WITHOUT_SHIFTS_SQL),
    (sales.table_number_conflicts, sales.TABLE_NUMBER_CONFLICTS_SQL),
    (sales.table_seatings, sales.TABLE_SEATINGS_SQL),
    (sales.price_drift, sales.PRICE_DRIFT_SQL),
    (sales.unsold_menu_items, sales.UNSOLD_MENU_ITEMS_SQL),
    (sales.category_menu_profile, sales.CATEGORY_MENU_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


LINE_REPORTS = [sales.daily_sales_by_category, sales.top_menu_items, sales.order_line_sums, sales.quarterly_category_sales]


@pytest.mark.parametrize("job", LINE_REPORTS, ids=lambda job: job.__name__)
def test_lines_are_reduced_in_one_sort_and_partitions_stay_small(spark, job):
    plan = explain_text(job(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in plan and "min_by" not in plan


@pytest.mark.parametrize("job", [sales.top_menu_items, sales.order_line_sums, sales.quarterly_category_sales], ids=lambda job: job.__name__)
def test_line_partitions_follow_the_rows(spark, tmp_path, monkeypatch, job):
    for name in ("guest_orders", "menu_items", "categories"):
        spark.createDataFrame([], SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = spark.range(1000).withColumns({"order_id": F.col("id"), "item_id": F.lit(1), "quantity": F.lit(2)})
    columns = [(F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SPECS["order_items"].schema]
    lines.select(columns).write.parquet(f"{tmp_path}/order_items.parquet")
    monkeypatch.setattr(feed, "LINES_A_PARTITION", 10)
    assert re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\), REPARTITION_BY_NUM", explain_text(job(spark, str(tmp_path)))) == ["100"]


def test_category_sales_join_a_large_menu_after_summing_lines(spark, tmp_path):
    day = dt.datetime(2026, 5, 1, 12)
    rows = {
        "guest_orders": [dict(order_id=o, ordered_at=day, status="Paid", changed_at=day) for o in (1, 2)],
        "order_items": [
            dict(order_id=o, item_id=i, quantity=2, unit_price=price and Decimal(price), received_at=day)
            for o, i, price in [(1, 1, "1.50"), (1, 2, "2.00"), (2, 1, "1.50"), (2, 3, None), (2, 9, "5.00")]
        ],
        "menu_items": [dict(item_id=i, category_id=c) for i, c in [(1, 1), (2, 1), (3, 2)]],
        "categories": [dict(category_id=1, name="Soups"), dict(category_id=2, name="Salads")],
    }
    for name, filled in rows.items():
        fields = SPECS[name].schema.fields
        values = [tuple(row.get(f.name) for f in fields) for row in filled]
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        spark.createDataFrame(values, types).write.parquet(f"{tmp_path}/{name}.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sales.quarterly_category_sales(spark, str(tmp_path))
        plan = explain_text(df, "simple")
        revenue = {row.category_name: (str(row.revenue), row.share) for row in df.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert revenue == {"Soups": ("10.00", 0.5), "Salads": ("0.00", 0.0), None: ("10.00", 0.5)}
    # From the menu's join down to the join of orders and lines, which stands below the sums.
    menu_join, order_join = (re.search(rf"SortMergeJoin \[{key}#", plan).start() for key in ("item_id", "order_id"))
    assert re.search(r"HashAggregate\(keys=\[[^\]]*item_id#", plan[menu_join:order_join])


def test_flagship_types_and_scan_filter(spark):
    df = sales.quarter_sales_detail(spark, data_dir("sf0.01"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "timestamp_ntz", "int", "int", "string", "string", "string", "int", "decimal(10,2)",
    ]
    assert df.count() > 0
    assert df.where(F.col("quarter") != 2).count() == 0


def test_flagship_reads_only_the_quarter_when_published(spark, tmp_path):
    from brigade.plans.feed import published_current_orders

    target = str(tmp_path / "orders")
    published_current_orders(spark, data_dir("sf0.01")).write.partitionBy("quarter_start").parquet(target)
    df = sales.quarter_sales_detail_published(spark, target, data_dir("sf0.01"))
    base = sales.quarter_sales_detail(spark, data_dir("sf0.01"))
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, base.collect()), key=repr)
    plan = explain_text(df)
    assert "PartitionFilters: [isnotnull(quarter_start" in plan and "(quarter_start" in plan and "= 2026-04-01)" in plan


def test_seatings_split_on_gap(spark):
    rows = [
        (1, dt.datetime(2026, 1, 1, 23, 0), "Paid", "10.00"),
        (1, dt.datetime(2026, 1, 2, 0, 30), "Paid", "5.00"),   # within 2 h across midnight
        (1, dt.datetime(2026, 1, 2, 0, 30), None, None),       # same instant
        (1, dt.datetime(2026, 1, 2, 2, 31), "paid", "7.00"),   # more than 2 h later
        (2, dt.datetime(2026, 1, 2, 2, 31), "Paid", None),
    ]
    df = spark.createDataFrame(rows, "table_id bigint, ordered_at timestamp_ntz, status string, total_amount string")
    df = df.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    from brigade.operators.sequences import sessionize

    out = sessionize(df, "table_id", "ordered_at", 2 * 3_600_000_000).groupBy("table_id", "session_start").count()
    got = sorted((r.table_id, r.session_start, r["count"]) for r in out.collect())
    assert got == [
        (1, dt.datetime(2026, 1, 1, 23, 0), 3),
        (1, dt.datetime(2026, 1, 2, 2, 31), 1),
        (2, dt.datetime(2026, 1, 2, 2, 31), 1),
    ]
