"""Merging duplicate records, against its SQL and on tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brigade.plans import duplicates, feed
from brigade.sources.sinks import latest_version, published_paths
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck, scale_dirs


@pytest.mark.parametrize("scale", scale_dirs())
def test_matches_sql(spark, scale):
    assert_same_rows(duplicates.merge_duplicate_records(spark, data_dir(scale)), duck(scale), duplicates.MERGE_DUPLICATE_RECORDS_SQL)


def test_an_order_keeps_its_first_line_of_a_merged_item(spark):
    def day(n):
        return dt.datetime(2026, 3, n)

    lines = spark.createDataFrame(
        [(1, 5, day(2), 1), (1, 6, day(1), 2), (2, 6, day(1), 3), (2, 7, day(1), 4), (3, 8, day(1), 5)],
        "order_id bigint, item_id bigint, received_at timestamp_ntz, quantity int",
    )
    menu = spark.createDataFrame([(5, "Soup"), (6, "Soup"), (7, "Soup"), (8, "soup")], "item_id bigint, name string")
    seats = spark.createDataFrame([(1, 10), (2, 10), (3, 30)], "table_id bigint, table_number int")
    orders = spark.createDataFrame([(1, 2), (2, 2), (3, 3)], "order_id bigint, table_id bigint")
    merged = duplicates.merged_lines(lines, duplicates.merge_groups(menu, "item_id", "name"))
    assert sorted((r.order_id, r.item_id, r.quantity) for r in merged.collect()) == [(1, 5, 2), (2, 5, 3)]
    report = duplicates.merge_report({"dining_tables": seats, "menu_items": menu, "orders": orders, "order_items": lines})
    assert sorted(map(tuple, report.collect())) == [("dining_tables", 2, 1, 2, 0), ("menu_items", 6, 5, 2, 0), ("menu_items", 7, 5, 0, 1)]


def test_merged_tables_have_no_duplicates_left(spark, tmp_path):
    source, root = data_dir("sf0.01"), str(tmp_path / "merged")
    report = duplicates.merge_duplicate_records_into(spark, source, root, "v1")
    version = latest_version(spark, root)
    assert not report.isEmpty() and duplicates.merge_duplicate_records_into(spark, source, root, "v2").isEmpty()
    assert latest_version(spark, root) == version
    tables = {name: spark.read.parquet(path) for name, path in published_paths(spark, root).items()}
    for table, key in (("dining_tables", "table_number"), ("menu_items", "name"), ("orders", "order_id")):
        assert tables[table].groupBy(key).count().where("count > 1").isEmpty()
    assert tables["orders"].count() == feed.current_orders(spark, source).count()
    removed = report.select("table_name", F.col("removed_id").alias("item_id")).where("table_name = 'menu_items'")
    assert tables["order_items"].join(removed, "item_id", "left_semi").isEmpty()
    assert tables["order_items"].groupBy("order_id", "item_id").count().where("count > 1").isEmpty()
