"""Edge cases of the column expressions and generic operators, on small rows
built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brigade.functions.columns import in_quarter_of, line_total, parse_iso_date, parse_money_text, signed_hours, wrapped_hours
from brigade.operators.feed import latest_per_key
from brigade.operators.keys import flag_repeated, resolve_unique
from brigade.operators.updates import affected_rows, delete_where, update_where

H = 3_600_000_000


def test_hours_round_half_away_from_zero_and_wrap(spark):
    rows = [(22 * H, 6 * H), (9 * H, 9 * H), (9 * H, 9 * H + 18_000_000), (16 * H, 0), (9 * H + 18_000_000, 9 * H), (8 * H, None)]
    df = spark.createDataFrame(rows, "start_time bigint, end_time bigint")
    got = [(r.s, r.w) for r in df.select(signed_hours().alias("s"), wrapped_hours().alias("w")).collect()]
    assert got == [
        (Decimal("-16.00"), Decimal("8.00")),
        (Decimal("0.00"), Decimal("0.00")),
        (Decimal("0.01"), Decimal("0.01")),
        (Decimal("-16.00"), Decimal("8.00")),
        (Decimal("-0.01"), Decimal("24.00")),  # 23.995 h rounds up
        (None, None),
    ]


def test_quarter_range_keeps_both_ends(spark):
    stamps = [
        dt.datetime(2026, 4, 1, 0, 0),
        dt.datetime(2026, 6, 30, 23, 59, 59, 999999),
        dt.datetime(2026, 7, 1, 0, 0),
        dt.datetime(2025, 5, 1),
        None,
    ]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    kept = [r.t for r in df.where(in_quarter_of("t", dt.date(2026, 5, 1))).collect()]
    assert kept == stamps[:2]


def test_line_total_is_exact_and_null_on_overflow(spark):
    df = spark.createDataFrame([(3, "0.10"), (2, "99999999.99"), (None, "1.00"), (-1, "2.50")], "quantity int, unit_price string")
    df = df.withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    assert [r.t for r in df.select(line_total().alias("t")).collect()] == [Decimal("0.30"), None, None, Decimal("-2.50")]


def test_text_parsing(spark):
    # Made-up salary and date texts in the shapes a hiring batch can carry.
    df = spark.createDataFrame(
        [("250000.00", "2026-03-01"), ("250,000", "01/03/2026"), ("n/a", "2026-02-30"), ("-5", None), ("1e3", "2026-3-1")],
        "salary string, hire_date string",
    )
    got = [(r.s, r.d) for r in df.select(parse_money_text("salary").alias("s"), parse_iso_date("hire_date").alias("d")).collect()]
    assert got == [
        (Decimal("250000.00"), dt.date(2026, 3, 1)),
        (None, None),
        (None, None),
        (Decimal("-5.00"), None),
        (None, None),
    ]


def test_update_and_delete_treat_null_as_not_matching(spark):
    df = spark.createDataFrame([(1, "Paid", 5), (2, None, 6), (3, "Cancelled", 7)], "id int, status string, v int")
    upd = update_where(df, F.col("status") != "Paid", {"v": 0}, matched="hit")
    assert [(r.id, r.v, r.hit) for r in upd.orderBy("id").collect()] == [(1, 5, False), (2, 6, False), (3, 0, True)]
    kept = delete_where(df, F.col("status") == "Cancelled")
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert df.select(affected_rows(df, F.col("status") != "Paid").alias("n")).first().n == 1


def test_latest_per_key_ignores_arrival_order_and_counts_changes(spark):
    rows = [(1, 3, "Paid"), (1, 1, "Pending"), (1, 3, "Paid"), (1, 2, None), (2, 5, "Served")]
    df = spark.createDataFrame(rows, "k int, t int, s string")
    got = {r.k: (r.s, r.n) for r in latest_per_key(df, "k", "t", ["s"], distinct_count="n").collect()}
    assert got == {1: ("Paid", 3), 2: ("Served", 1)}


def test_repeats_and_lookups_never_drop_or_multiply_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id int, phone string")
    flagged = {r.id: r.dup for r in flag_repeated(rows, "phone", "dup").collect()}
    assert flagged == {1: True, 2: True, 3: False, 4: False, 5: False}
    menu = spark.createDataFrame([(10, "Soup"), (11, "Soup"), (12, "Tea")], "item_id int, name string")
    batch = spark.createDataFrame([(1, "Soup"), (2, "Tea"), (3, "tea"), (4, None)], "intake_id int, item_name string")
    got = {r.intake_id: (r.item_id, r.n) for r in resolve_unique(batch, menu, "item_name", "name", "item_id", "item_id", "n").collect()}
    assert got == {1: (None, 2), 2: (12, 1), 3: (None, 0), 4: (None, 0)}


def test_schema_check_rejects_missing_extra_and_retyped_columns(spark, tmp_path):
    import pytest

    from brigade.plans.audits import raw_schema_profile
    from brigade.sources.tables import SchemaMismatch, read_table

    good = "category_id int, name string, description string"
    bad = {
        "missing": "category_id int, name string",
        "extra": "category_id int, name string, description string, colour string",
        "retyped": "category_id string, name string, description string",
    }
    spark.createDataFrame([(1, "Soups", None)], good).write.parquet(str(tmp_path / "ok" / "categories.parquet"))
    assert read_table(spark, str(tmp_path / "ok"), "categories").count() == 1
    for name, ddl in bad.items():
        row = {"missing": (1, "Soups"), "extra": (1, "Soups", None, "red"), "retyped": ("1", "Soups", None)}[name]
        spark.createDataFrame([row], ddl).write.parquet(str(tmp_path / name / "categories.parquet"))
        with pytest.raises(SchemaMismatch):
            read_table(spark, str(tmp_path / name), "categories")
    from brigade.model import RAW_TABLES
    from tests.conftest import data_dir

    for spec in RAW_TABLES:
        if spec.name != "categories":
            spark.read.parquet(f"{data_dir('sf0.001')}/{spec.name}.parquet").write.parquet(str(tmp_path / "missing" / f"{spec.name}.parquet"))
    with pytest.raises(SchemaMismatch):
        raw_schema_profile(spark, str(tmp_path / "missing"))


def test_money_and_parsing_jobs_do_not_depend_on_ansi_mode(spark):
    from brigade.plans import audits, loads, menu, sales
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir, duck, scale_dirs

    scale = scale_dirs()[-1]
    cases = [
        (loads.load_staff_intake, loads.LOAD_STAFF_INTAKE_SQL),
        (loads.load_order_lines, loads.LOAD_ORDER_LINES_SQL),
        (menu.menu_patch_outcomes, menu.MENU_PATCH_OUTCOMES_SQL),
        (sales.reconcile_totals, sales.RECONCILE_TOTALS_SQL),
        (audits.audit_type_bounds, audits.AUDIT_TYPE_BOUNDS_SQL),
    ]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for job, sql in cases:
            assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
