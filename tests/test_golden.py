"""The restaurant's seed scenario, replayed once and twice through the
generic operators, against results worked out by hand.

Amounts, dates and relations follow the seed script; people, phones,
categories and items carry made-up placeholder labels (Firstn, tel-n, cat-n,
item-n)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import line_total, ntz, signed_hours
from brigade.operators.keys import resolve_unique
from brigade.operators.loading import append_rows, insert_if_absent, insert_ignore_conflicts
from brigade.plans.corrections import apply_delete, build_add_item, build_mark_unavailable, build_recompute_totals, plan_delete
from brigade.plans.sales import build_quarter_sales_detail, build_reconcile_totals
from brigade.session import checkpointed

H = 3_600_000_000
LOADED_AT = dt.datetime(2026, 6, 3, 23, 0)

SCHEMAS = {
    "dining_tables": "table_id bigint, table_number int, capacity int, status string, is_window_seat boolean",
    "staff": "staff_id bigint, first_name string, last_name string, role string, phone string, salary decimal(10,2), hire_date date",
    "categories": "category_id int, name string, description string",
    "shifts": "shift_id bigint, staff_id bigint, shift_date date, start_time bigint, end_time bigint",
    "menu_items": "item_id bigint, category_id int, name string, price decimal(10,2), is_available boolean, calories int",
    "guest_orders": "order_id bigint, table_id bigint, staff_id bigint, ordered_at timestamp_ntz, status string, "
    "total_amount decimal(10,2), changed_at timestamp_ntz, received_at timestamp_ntz",
    "order_items": "order_id bigint, item_id bigint, quantity int, unit_price decimal(10,2), received_at timestamp_ntz",
}


def _money(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("decimal(10,2)") for c in cols})


def empty_state(spark) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], ddl) for name, ddl in SCHEMAS.items()}


def one_run(spark, s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    s = dict(s)
    # 1. Dimensions by natural key (insert if absent), shifts and orders appended.
    tables = spark.createDataFrame(
        [(1, 101, 2, "Available", True), (2, 102, 4, "Available", False), (3, 103, 4, "Available", True),
         (4, 104, 6, "Available", False), (5, 105, 8, "Available", True)],
        "_seq int, table_number int, capacity int, status string, is_window_seat boolean",
    )
    s["dining_tables"], _ = insert_if_absent(s["dining_tables"], tables, ["table_number"], "table_id", ["_seq"])
    staff = _money(
        spark.createDataFrame(
            [(n, f"First{n}", f"Last{n}", role, f"tel-{n}", str(sal), dt.date(2026, 3, d))
             for n, role, sal, d in [(1, "Manager", 450000, 1), (2, "Bartender", 230000, 5), (3, "Hostess", 210000, 10),
                                     (4, "Server", 180000, 12), (5, "Sous Chef", 380000, 15)]],
            "_seq int, first_name string, last_name string, role string, phone string, salary string, hire_date date",
        ),
        "salary",
    )
    s["staff"], _ = insert_if_absent(s["staff"], staff, ["phone"], "staff_id", ["_seq"])
    shifts = spark.createDataFrame(
        [(1, "tel-1", dt.date(2026, 6, 1), 8 * H, 16 * H), (2, "tel-4", dt.date(2026, 6, 1), 16 * H, 0),
         (3, "tel-2", dt.date(2026, 6, 1), 18 * H, 2 * H), (4, "tel-1", dt.date(2026, 6, 2), 8 * H, 16 * H),
         (5, "tel-4", dt.date(2026, 6, 2), 16 * H, 0)],
        "_seq int, phone string, shift_date date, start_time bigint, end_time bigint",
    )
    shifts = resolve_unique(shifts, s["staff"], "phone", "phone", "staff_id", "staff_id", "_m").drop("phone", "_m")
    s["shifts"], _ = append_rows(s["shifts"], shifts, "shift_id", ["_seq"])
    cats = spark.createDataFrame([(n, f"cat-{n}", None) for n in range(1, 6)], "_seq int, name string, description string")
    s["categories"], _ = insert_if_absent(s["categories"], cats, ["name"], "category_id", ["_seq"])
    items = _money(
        spark.createDataFrame(
            [(n, f"cat-{c}", f"item-{n}", str(p), True, cal) for n, c, p, cal in [
                (1, 1, 2400, 350), (2, 1, 1200, 280), (3, 2, 8500, 820), (4, 2, 6200, 540), (5, 2, 4800, 670),
                (6, 3, 1800, 450), (7, 3, 2200, 580), (8, 4, 1100, 120), (9, 4, 1500, 160), (10, 5, 1600, 410)]],
            "_seq int, category string, name string, price string, is_available boolean, calories int",
        ),
        "price",
    )
    items = resolve_unique(items, s["categories"], "category", "name", "category_id", "category_id", "_m").drop("category", "_m")
    s["menu_items"], _ = insert_if_absent(s["menu_items"], items, ["name"], "item_id", ["_seq"])
    day = dt.date(2026, 6, 3)
    orders = _money(
        spark.createDataFrame(
            [(n, tn, ph, dt.datetime.combine(day, dt.time(h, m)), st, str(tot)) for n, tn, ph, h, m, st, tot in [
                (1, 101, "tel-1", 12, 30, "Paid", 5200), (2, 102, "tel-1", 13, 0, "Paid", 10300),
                (3, 103, "tel-4", 18, 15, "Served", 14700), (4, 104, "tel-4", 19, 0, "Pending", 6200),
                (5, 105, "tel-2", 19, 30, "Cancelled", 1800), (6, 101, "tel-1", 20, 0, "Paid", 3500),
                (7, 102, "tel-4", 20, 15, "Served", 8500), (8, 103, "tel-2", 21, 0, "Pending", 1100),
                (9, 104, "tel-1", 21, 30, "Paid", 2400), (10, 105, "tel-4", 22, 0, "Paid", 16200)]],
            "_seq int, table_number int, phone string, ordered_at timestamp_ntz, status string, total_amount string",
        ),
        "total_amount",
    )
    orders = resolve_unique(orders, s["dining_tables"], "table_number", "table_number", "table_id", "table_id", "_m1")
    orders = resolve_unique(orders, s["staff"], "phone", "phone", "staff_id", "staff_id", "_m2")
    orders = orders.withColumn("changed_at", F.col("ordered_at")).withColumn("received_at", ntz(LOADED_AT))
    s["guest_orders"], _ = append_rows(s["guest_orders"], orders.drop("table_number", "phone", "_m1", "_m2"), "order_id", ["_seq"])
    s = {k: checkpointed(v) for k, v in s.items()}
    # 2. Two of item-1 at its current price on every pending order lacking it.
    added = build_add_item(s["guest_orders"], s["order_items"], s["menu_items"], "item-1")
    s["order_items"], _ = append_rows(s["order_items"], added.select("order_id", "item_id", "quantity", "unit_price").withColumn("received_at", ntz(LOADED_AT)))
    # 3. Six lines, ignoring keys already present.
    lines = _money(
        spark.createDataFrame(
            [(1, 1, "item-6", 1, "1800"), (2, 1, "item-9", 2, "1500"), (3, 2, "item-3", 1, "8500"),
             (4, 2, "item-8", 1, "1100"), (5, 3, "item-4", 2, "6200"), (6, 3, "item-7", 1, "2200")],
            "_seq int, order_id bigint, item string, quantity int, unit_price string",
        ),
        "unit_price",
    )
    lines = resolve_unique(lines, s["menu_items"], "item", "name", "item_id", "item_id", "_m").drop("item", "_m")
    lines = lines.withColumn("received_at", ntz(LOADED_AT))
    s["order_items"], _ = insert_ignore_conflicts(s["order_items"], lines, ["order_id", "item_id"], "_seq")
    # 4. Item 9 unavailable.
    s["menu_items"] = build_mark_unavailable(s["menu_items"], "item-9").drop("matched")
    # 5. Unpaid totals recomputed from the lines.
    totals = build_recompute_totals(s["guest_orders"], s["order_items"]).select("order_id", F.col("total_amount").alias("_t"))
    s["guest_orders"] = s["guest_orders"].join(totals, "order_id").withColumn("total_amount", F.col("_t")).drop("_t")
    s["guest_orders"] = s["guest_orders"].select(*[c.split(" ")[0] for c in SCHEMAS["guest_orders"].split(", ")])
    # 6. Cancelled orders deleted with their lines.
    deleted, blockers = plan_delete(s, "guest_orders", F.col("status") == "Cancelled")
    s = apply_delete(s, deleted, blockers)
    return {k: checkpointed(v) for k, v in s.items()}



def _report(s, as_of):
    lines = s["order_items"].withColumn("line_total", line_total())
    return build_quarter_sales_detail(
        s["guest_orders"], lines, s["dining_tables"], s["staff"], s["menu_items"], s["categories"], as_of
    )


def _measures(s):
    lines = s["order_items"].withColumn("line_total", line_total())
    detail = _report(s, dt.date(2026, 6, 3)).collect()
    return {
        "dims": tuple(s[n].count() for n in ("dining_tables", "staff", "categories", "menu_items")),
        "shifts": s["shifts"].count(),
        "hours": s["shifts"].select(F.sum(signed_hours())).first()[0],
        "orders": s["guest_orders"].count(),
        "total": s["guest_orders"].select(F.sum("total_amount")).first()[0],
        "lines": s["order_items"].count(),
        "line_total": lines.select(F.sum("line_total")).first()[0],
        "report": len(detail),
        "report_without_lines": sum(1 for r in detail if r.item_name is None),
        "report_next_quarter": _report(s, dt.date(2026, 7, 1)).count(),
        "reconcile": build_reconcile_totals(s["guest_orders"], lines).count(),
    }


@pytest.fixture(scope="module")
def runs(spark):
    first = one_run(spark, empty_state(spark))
    second = one_run(spark, first)
    return first, second


def test_one_run(runs):
    assert _measures(runs[0]) == {
        "dims": (5, 5, 5, 10), "shifts": 5, "hours": Decimal("-32.00"), "orders": 9, "total": Decimal("61800.00"),
        "lines": 8, "line_total": Decimal("38600.00"), "report": 12, "report_without_lines": 4,
        "report_next_quarter": 0, "reconcile": 5,
    }


def test_two_runs(runs):
    assert _measures(runs[1]) == {
        "dims": (5, 5, 5, 10), "shifts": 10, "hours": Decimal("-64.00"), "orders": 18, "total": Decimal("109000.00"),
        "lines": 10, "line_total": Decimal("48200.00"), "report": 21, "report_without_lines": 11,
        "report_next_quarter": 0, "reconcile": 10,
    }


def test_ids_follow_load_order_and_replays_get_new_ids(runs):
    first, second = runs
    assert sorted(r.order_id for r in first["guest_orders"].collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert sorted(r.order_id for r in second["guest_orders"].collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 17, 18, 19, 20]
    with_item = sorted(r.order_id for r in second["order_items"].where(F.col("item_id") == 1).collect())
    assert with_item == [4, 8, 14, 18]
    assert [r.is_available for r in first["menu_items"].where(F.col("name") == "item-9").collect()] == [False]
