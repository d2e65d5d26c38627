"""Edge cases of loads, checks, patches and deletes on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brigade.model import GUEST_ORDERS, MENU_ITEMS, ORDER_ITEMS, SPECS, STAFF
from brigade.operators.audits import audit_rows, missing_parents
from brigade.operators.conform import apply_defaults
from brigade.operators.loading import insert_if_absent
from brigade.plans.corrections import apply_delete, plan_delete
from brigade.plans.menu import label_patches


def _hits(df):
    return {(r.audit, r.row_key, r.detail) for r in df.collect()}


def test_default_fills_only_an_omitted_column(spark):
    omitted = spark.createDataFrame([(1, 1, 1)], "order_id bigint, table_id bigint, staff_id bigint")
    explicit = spark.createDataFrame([(2, 1, 1, None)], "order_id bigint, table_id bigint, staff_id bigint, status string")
    assert apply_defaults(omitted, GUEST_ORDERS).first().status == "Pending"
    assert apply_defaults(explicit, GUEST_ORDERS).first().status is None
    assert apply_defaults(omitted.drop("ordered_at"), GUEST_ORDERS).first().ordered_at is not None


def test_null_natural_keys_are_inserted_on_every_replay(spark):
    target = spark.createDataFrame([], "staff_id bigint, phone string")
    batch = spark.createDataFrame([(1, None), (2, None), (3, "tel-9")], "_seq int, phone string")
    state, added = insert_if_absent(target, batch, ["phone"], "staff_id", ["_seq"])
    state, again = insert_if_absent(state, batch, ["phone"], "staff_id", ["_seq"])
    assert added.count() == 3 and again.count() == 2
    assert sorted(r.staff_id for r in state.collect()) == [1, 2, 3, 4, 5]


def test_checks_fail_only_on_false(spark):
    orders = spark.createDataFrame([(1, None), (2, "paid"), (3, "Paid")], "order_id bigint, status string")
    assert _hits(audit_rows({"guest_orders": orders}, ["checks"])) == {("checks", "2", "chk_order_status")}
    # Made-up rows on both sides of each boundary.
    menu = spark.createDataFrame(
        [(1, 1, "a", "-0.01", None), (2, 1, "b", "0", None), (3, 1, "c", "1", 0), (4, 1, "d", "1", 5)],
        "item_id bigint, category_id int, name string, price string, calories int",
    ).withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn("is_available", F.lit(True))
    assert _hits(audit_rows({"menu_items": menu.select(*MENU_ITEMS.column_names)}, ["checks"])) == {
        ("checks", "1", "chk_menu_item_price"),
        ("checks", "3", "chk_menu_calories"),
    }
    staff = spark.createDataFrame(
        [(1, "A", "B", "r", None, "0", dt.date(2026, 1, 2)), (2, "A", "B", "r", None, "-1", dt.date(2026, 1, 1))],
        "staff_id bigint, first_name string, last_name string, role string, phone string, salary string, hire_date date",
    ).withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    assert _hits(audit_rows({"staff": staff}, ["checks"])) == {
        ("checks", "2", "chk_staff_salary_positive"),
        ("checks", "2", "chk_staff_hire_date"),
    }


def test_full_name_limit_counts_the_derived_text(spark):
    long = "x" * 80
    staff = spark.createDataFrame(
        [(1, long, long, "r", None, None, None), (2, long + "   ", "y", "r", None, None, None)],
        "staff_id bigint, first_name string, last_name string, role string, phone string, salary decimal(10,2), hire_date date",
    )
    hits = _hits(audit_rows({"staff": staff.select(*STAFF.column_names)}, ["type_bounds"]))
    assert hits == {("type_bounds", "1", "full_name")}


def test_patch_labels(spark):
    menu = spark.createDataFrame([(1, 1, "Soup", None, True, 100)], "item_id bigint, category_id int, name string, price decimal(10,2), is_available boolean, calories int")
    # Made-up patches covering each label.
    patches = spark.createDataFrame(
        [(1, 1, "price", "9.99"), (2, 1, "price", "abc"), (3, 1, "calories", None), (4, 1, "item_id", "5"),
         (5, 1, "Price", "1"), (6, 999, "price", "1"), (7, 999, "Price", "1"), (8, 1, " price", "1"),
         (9, 1, "is_available", "YES"), (10, 1, "price", "12,50"), (11, 1, "calories", "1e3"), (12, 1, "name", " Soup ")],
        "seq bigint, item_id bigint, column_name string, value string",
    ).withColumn("submitted_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.seq: r.outcome for r in label_patches(patches, menu).collect()}
    assert got == {
        1: "applied", 2: "bad_value", 3: "applied", 4: "read_only", 5: "unknown_column", 6: "no_row",
        7: "unknown_column", 8: "unknown_column", 9: "applied", 10: "bad_value", 11: "bad_value", 12: "applied",
    }


def test_orphans_and_deletes(spark):
    ts = dt.datetime(2026, 6, 3, 12)
    tables = {
        "staff": spark.createDataFrame([(3, "A", "B", "r", None, None, None), (4, "C", "D", "r", None, None, None)], ", ".join(f"{c.name} {c.dtype}" for c in STAFF.columns)),
        "shifts": spark.createDataFrame([(1, 3, dt.date(2026, 6, 1), 0, 1), (2, 4, dt.date(2026, 6, 1), 0, 1)], ", ".join(f"{c.name} {c.dtype}" for c in SPECS["shifts"].columns)),
        "guest_orders": spark.createDataFrame([(1, 1, 4, ts, "Paid", None, ts, ts)], ", ".join(f"{c.name} {c.dtype}" for c in GUEST_ORDERS.columns)),
        "order_items": spark.createDataFrame([(1, 1, 1, None, ts), (1, 2, 1, None, ts), (999, 1, 1, None, ts)], ", ".join(f"{c.name} {c.dtype}" for c in ORDER_ITEMS.columns)),
    }
    from brigade.model import RELATIONS

    rel = [r for r in RELATIONS if r.name == "order_items.order_id"][0]
    assert [(r.missing_key, r.child_rows) for r in missing_parents(tables["order_items"], tables["guest_orders"], rel).collect()] == [(999, 1)]
    # Employee 4 has an order: the delete is blocked and nothing changes.
    deleted, blockers = plan_delete(tables, "staff", F.col("staff_id") == 4)
    assert blockers["guest_orders.staff_id"].count() == 1
    # Employee 3 has only a shift: both go.
    deleted, blockers = plan_delete(tables, "staff", F.col("staff_id") == 3)
    after = apply_delete(tables, deleted, blockers)
    assert [r.staff_id for r in after["staff"].collect()] == [4]
    assert [r.shift_id for r in after["shifts"].collect()] == [2]
    # Deleting order 1 takes its two lines and leaves the orphan line alone.
    deleted, blockers = plan_delete(tables, "guest_orders", F.col("order_id") == 1)
    after = apply_delete(tables, deleted, blockers)
    assert after["guest_orders"].count() == 0
    assert [(r.order_id, r.item_id) for r in after["order_items"].collect()] == [(999, 1)]


def test_recomputing_totals_twice_changes_nothing(spark):
    from brigade.plans.common import Tables
    from brigade.plans.corrections import build_recompute_totals
    from tests.conftest import data_dir

    t = Tables(spark, data_dir("sf0.01"))
    once = build_recompute_totals(t["guest_orders"], t["order_items"])
    feed = once.join(t["guest_orders"].groupBy("order_id").agg(F.max("changed_at").alias("changed_at")), "order_id").select(
        "order_id", "status", "total_amount", "changed_at"
    )
    twice = build_recompute_totals(feed, t["order_items"])
    a = {r.order_id: r.total_amount for r in once.collect()}
    b = {r.order_id: r.total_amount for r in twice.collect()}
    assert a == b


def test_report_has_one_row_per_line_or_one_per_order_without_lines(spark):
    import datetime as dt

    from brigade.operators.feed import current_orders
    from brigade.plans.common import Tables
    from brigade.plans.sales import lines_by_order, quarter_sales_detail
    from tests.conftest import data_dir

    t = Tables(spark, data_dir("sf0.01"))
    detail = quarter_sales_detail(spark, data_dir("sf0.01"), dt.date(2026, 5, 15))
    per_order = {r.order_id: r["count"] for r in detail.groupBy("order_id").count().collect()}
    cur = current_orders(t["guest_orders"], columns=("ordered_at",))
    in_q = cur.where((F.col("ordered_at") >= F.lit("2026-04-01").cast("timestamp_ntz")) & (F.col("ordered_at") < F.lit("2026-07-01").cast("timestamp_ntz")))
    lines = {r.order_id: r["count"] for r in lines_by_order(t["order_items"]).groupBy("order_id").count().collect()}
    expected = {r.order_id: max(1, lines.get(r.order_id, 0)) for r in in_q.collect()}
    assert per_order == expected
