"""Audits, corrections, menu patches and shift jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from brigade.plans import audits, corrections, feed, menu, shifts
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck, scale_dirs

CASES = [
    (feed.current_orders, feed.CURRENT_ORDERS_SQL),
    (feed.dedupe_order_feed, feed.DEDUPE_ORDER_FEED_SQL),
    (feed.publish_current_orders, feed.PUBLISH_CURRENT_ORDERS_SQL),
    (feed.order_status_durations, feed.ORDER_STATUS_DURATIONS_SQL),
    (feed.late_arrivals_report, feed.LATE_ARRIVALS_REPORT_SQL),
    (audits.audit_not_null, audits.AUDIT_NOT_NULL_SQL),
    (audits.audit_checks, audits.AUDIT_CHECKS_SQL),
    (audits.audit_unique, audits.AUDIT_UNIQUE_SQL),
    (audits.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    (audits.audit_type_bounds, audits.AUDIT_TYPE_BOUNDS_SQL),
    (audits.audit_summary, audits.AUDIT_SUMMARY_SQL),
    (audits.raw_schema_profile, audits.RAW_SCHEMA_PROFILE_SQL),
    (corrections.add_flatbread_to_pending, corrections.ADD_FLATBREAD_TO_PENDING_SQL),
    (corrections.mark_item_unavailable, corrections.MARK_ITEM_UNAVAILABLE_SQL),
    (corrections.recompute_unpaid_totals, corrections.RECOMPUTE_UNPAID_TOTALS_SQL),
    (corrections.purge_cancelled_orders, corrections.PURGE_CANCELLED_ORDERS_SQL),
    (corrections.offboard_staff, corrections.OFFBOARD_STAFF_SQL),
    (corrections.retire_unavailable_items, corrections.RETIRE_UNAVAILABLE_ITEMS_SQL),
    (corrections.delete_blocked_tables, corrections.DELETE_BLOCKED_TABLES_SQL),
    (corrections.correction_impact, corrections.CORRECTION_IMPACT_SQL),
    (corrections.cascade_delete_closure, corrections.CASCADE_DELETE_CLOSURE_SQL),
    (menu.menu_patch_outcomes, menu.MENU_PATCH_OUTCOMES_SQL),
    (menu.apply_menu_patches, menu.APPLY_MENU_PATCHES_SQL),
    (menu.menu_price_history, menu.MENU_PRICE_HISTORY_SQL),
    (menu.menu_name_collisions, menu.MENU_NAME_COLLISIONS_SQL),
    (menu.phone_collisions, menu.PHONE_COLLISIONS_SQL),
    (shifts.shift_hours_wrapped, shifts.SHIFT_HOURS_WRAPPED_SQL),
    (shifts.staff_hours_weekly, shifts.STAFF_HOURS_WEEKLY_SQL),
    (shifts.duplicate_shifts, shifts.DUPLICATE_SHIFTS_SQL),
    (shifts.orders_outside_shift, shifts.ORDERS_OUTSIDE_SHIFT_SQL),
    (shifts.overlapping_shifts, shifts.OVERLAPPING_SHIFTS_SQL),
    (shifts.staff_on_duty_peak, shifts.STAFF_ON_DUTY_PEAK_SQL),
]


@pytest.mark.parametrize("scale", scale_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)
