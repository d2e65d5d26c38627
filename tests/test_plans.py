"""Plan properties of the batch jobs: no cartesian products or nested-loop
joins, no Python evaluation, and single-partition exchanges only where a
global aggregate merges one partial row per task."""

from __future__ import annotations

import pytest

from brigade.plans import audits, corrections, duplicates, feed, loads, menu, order_store, sales, shifts, sketches
from tests.compare import explain_text
from tests.conftest import data_dir

JOBS = [
    feed.current_orders, feed.dedupe_order_feed, feed.order_status_durations, feed.late_arrivals_report,
    loads.load_dining_tables, loads.load_staff, loads.load_menu_items, loads.load_shifts, loads.load_order_lines,
    loads.load_line_intake, loads.incremental_line_load, loads.intake_batch_report, loads.load_rejections,
    corrections.add_flatbread_to_pending, corrections.mark_item_unavailable, corrections.recompute_unpaid_totals,
    corrections.purge_cancelled_orders, corrections.offboard_staff, corrections.retire_unavailable_items,
    corrections.delete_blocked_tables, duplicates.merge_duplicate_records,
    menu.apply_menu_patches, menu.menu_patch_outcomes, menu.menu_price_history, menu.menu_name_collisions, menu.phone_collisions,
    audits.audit_not_null, audits.audit_checks, audits.audit_unique, audits.audit_foreign_keys, audits.audit_type_bounds,
    audits.audit_summary,
    sales.quarter_sales_detail, sales.reconcile_totals, sales.order_line_sums, sales.daily_sales_by_category,
    sales.quarterly_category_sales, sales.staff_sales_ranking, sales.top_menu_items, sales.table_utilization,
    sales.hourly_order_load, sales.revenue_running_total, sales.sales_rollup, sales.order_status_mix,
    sales.cancellation_rate_by_staff, sales.staff_without_shifts, sales.table_number_conflicts, sales.table_seatings,
    sales.price_drift, sales.unsold_menu_items, sales.category_menu_profile,
    shifts.shift_hours_wrapped, shifts.staff_hours_weekly, shifts.duplicate_shifts, shifts.orders_outside_shift,
    shifts.overlapping_shifts, shifts.staff_on_duty_peak, shifts.sales_per_labor_hour,
    order_store.upsert_order_batch, order_store.archive_closed_orders, order_store.order_state_history, order_store.sales_restatement,
    sketches.approx_distinct_items_per_day, sketches.approx_order_value_quantiles, sketches.approx_top_items,
    sketches.approx_shift_length_percentiles, sketches.approx_tables_per_staff,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        plan = explain_text(job(spark, data_dir("sf0.001")), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for marker in FORBIDDEN:
        assert marker not in plan, marker
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1 : i + 3])
            assert "HashAggregate" in below or "partial_" in below or "Window" in below, line


def test_flagship_reads_only_needed_columns(spark):
    plan = explain_text(sales.quarter_sales_detail(spark, data_dir("sf0.001")), "formatted")
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    orders = [s for s in schemas if "changed_at" in s]
    assert orders and all("status" not in s and "total_amount" not in s and "received_at" not in s for s in orders)
    lines = [s for s in schemas if "unit_price" in s]
    assert lines and all("item_id" in s and "quantity" in s for s in lines)


def test_flagship_reduces_orders_and_lines_by_hash(spark):
    plan = explain_text(sales.quarter_sales_detail(spark, data_dir("sf0.001")), "simple")
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_the_audit_summary_reads_each_table_once(spark):
    plan = explain_text(audits.audit_summary(spark, data_dir("sf0.001")), "simple")
    for table in audits.AUDITED:
        assert plan.count(f"{table}.parquet") == 1
