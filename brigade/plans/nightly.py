"""The nightly run: load every raw batch, apply the corrections in order,
audit the result and publish the tables only when every step passed.

Each step reads the tables left by the steps before it, writes its own
output tables to its own folder of the run and then appends a progress
record. A run that stops partway is resumed by calling ``nightly_run``
again with the same run folder: steps with a progress record are not run
again (their recorded tables are read instead), and a step that was
interrupted before its record is rerun from the same inputs, overwriting
only its own folder. So the resumed run ends with the same tables as an
uninterrupted one and applies no step twice.

Steps keep going after a failed step (so the report lists every problem),
but publishing happens only when all of them passed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.columns import ntz
from brigade.model import CATEGORIES, DINING_TABLES, MENU_ITEMS, SHIFTS, STAFF
from brigade.operators.audits import audit_summary
from brigade.operators.conform import conform
from brigade.operators.feed import current_orders
from brigade.operators.updates import refresh_derived
from brigade.plans import corrections, loads
from brigade.plans.common import HOUSE_ITEM, Tables
from brigade.session import checkpointed, work_dir
from brigade.sources.sinks import append_record, publish_together, read_records

ORDER_COLUMNS = ("table_id", "staff_id", "ordered_at", "status", "total_amount", "changed_at")
LINE_COLUMNS = ("order_id", "item_id", "quantity", "unit_price", "received_at")


class RunStopped(RuntimeError):
    """The run was asked to stop after a step (used to rehearse restarts)."""


@dataclass
class StepResult:
    tables: dict[str, DataFrame]
    passed: bool
    rows: int
    rejected: int


def _outcome_counts(outcomes: DataFrame) -> tuple[bool, int, int]:
    c = outcomes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    ).first()
    return c.rejected == 0, c.rows, c.rejected


def _rejected(outcomes: DataFrame, source: str) -> dict[str, DataFrame]:
    """The step's rejected input rows with their reasons, kept in the run
    folder so that a blocked run shows what to fix."""
    return {f"rejected_{source}": outcomes.where(F.col("outcome") == "rejected")}


def _step_dining_tables(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.dining_table_outcomes(raw["dining_tables"]))
    ok, rows, rejected = _outcome_counts(out)
    return StepResult({"dining_tables": conform(out.select(*DINING_TABLES.column_names), DINING_TABLES), **_rejected(out, "dining_tables")}, ok, rows, rejected)


def _step_staff(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.staff_outcomes(raw["staff"]))
    ok, rows, rejected = _outcome_counts(out)
    return StepResult({"staff": refresh_derived(out.select(*STAFF.column_names), "staff"), **_rejected(out, "staff")}, ok, rows, rejected)


def _step_categories(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    from brigade.operators.audits import audit_rows, audit_unique

    cats = conform(raw["categories"], CATEGORIES)
    bad = audit_rows({"categories": cats}).count() + audit_unique({"categories": cats}).count()
    return StepResult({"categories": cats}, bad == 0, cats.count(), bad)


def _step_menu(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.menu_outcomes(raw["menu_items"], state["categories"]))
    ok, rows, rejected = _outcome_counts(out)
    return StepResult({"menu_items": out.select(*MENU_ITEMS.column_names), **_rejected(out, "menu_items")}, ok, rows, rejected)


def _step_shifts(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.shift_outcomes(raw["shifts"], state["staff"]))
    ok, rows, rejected = _outcome_counts(out)
    return StepResult({"shifts": refresh_derived(out.select(*SHIFTS.column_names), "shifts"), **_rejected(out, "shifts")}, ok, rows, rejected)


def _step_orders(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    orders = checkpointed(current_orders(raw["guest_orders"], columns=ORDER_COLUMNS))
    return StepResult({"orders": orders}, True, orders.count(), 0)


def _step_lines(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.order_line_outcomes(raw["order_items"], state["orders"], state["menu_items"]))
    ok, rows, rejected = _outcome_counts(out)
    # Skipped entries of a key count too: any input row breaking a rule fails the batch.
    ok = ok and out.where(F.col("_bad") > 0).isEmpty()
    kept = out.where(F.col("outcome") == "inserted").select(*LINE_COLUMNS)
    return StepResult({"order_items": kept, **_rejected(out, "order_items")}, ok, rows, rejected)


def _step_staff_intake(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.staff_intake_with_ids(raw["staff_intake"], state["staff"]))
    ok, rows, rejected = _outcome_counts(out)
    added = out.where(F.col("outcome") == "inserted").select(*state["staff"].columns)
    return StepResult({"staff": state["staff"].unionByName(added), **_rejected(out, "staff_intake")}, ok, rows, rejected)


def _step_line_intake(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    out = checkpointed(loads.line_intake_outcomes(raw["line_intake"], state["menu_items"], state["order_items"], state["orders"]))
    ok, rows, rejected = _outcome_counts(out)
    added = out.where(F.col("outcome") == "inserted").select(
        "order_id", "item_id", "quantity", "unit_price", ntz(clock).alias("received_at")
    )
    return StepResult({"order_items": state["order_items"].unionByName(added), **_rejected(out, "line_intake")}, ok, rows, rejected)


def _step_add_item(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    new = checkpointed(corrections.build_add_item(state["orders"], state["order_items"], state["menu_items"], HOUSE_ITEM))
    added = new.select("order_id", "item_id", "quantity", "unit_price", ntz(clock).alias("received_at"))
    return StepResult({"order_items": state["order_items"].unionByName(added)}, True, new.count(), 0)


def _step_mark_unavailable(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    menu = corrections.build_mark_unavailable(state["menu_items"], HOUSE_ITEM)
    matched = menu.where("matched").count()
    return StepResult({"menu_items": menu.drop("matched")}, True, matched, 0)


def _step_recompute(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    orders = corrections.recomputed_totals(state["orders"], state["order_items"]).select("order_id", *ORDER_COLUMNS)
    changed = state["orders"].where(F.col("status").isNotNull() & (F.col("status") != "Paid")).count()
    return StepResult({"orders": orders}, True, changed, 0)


def _step_purge(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    deleted = checkpointed(corrections.cancelled_rows(state["orders"], state["order_items"]))
    gone = deleted.where(F.col("table_name") == "orders").select("order_id")
    return StepResult(
        {
            "orders": state["orders"].join(gone, "order_id", "left_anti"),
            "order_items": state["order_items"].join(gone, "order_id", "left_anti"),
        },
        True,
        deleted.count(),
        0,
    )


def _step_audit(raw: Tables, state: dict, clock: dt.datetime) -> StepResult:
    tables = {
        "dining_tables": state["dining_tables"],
        "staff": state["staff"],
        "categories": state["categories"],
        "shifts": state["shifts"],
        "menu_items": state["menu_items"],
        "guest_orders": state["orders"],
        "order_items": state["order_items"],
    }
    summary = checkpointed(audit_summary(tables))
    bad = summary.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0]
    return StepResult({"audit_summary": summary}, bad == 0, summary.count(), int(bad))


STEPS: list[tuple[str, Callable]] = [
    ("load_dining_tables", _step_dining_tables),
    ("load_staff", _step_staff),
    ("load_categories", _step_categories),
    ("load_menu_items", _step_menu),
    ("load_shifts", _step_shifts),
    ("merge_order_feed", _step_orders),
    ("load_order_lines", _step_lines),
    ("load_staff_intake", _step_staff_intake),
    ("load_line_intake", _step_line_intake),
    ("add_house_item_to_pending", _step_add_item),
    ("mark_house_item_unavailable", _step_mark_unavailable),
    ("recompute_unpaid_totals", _step_recompute),
    ("purge_cancelled_orders", _step_purge),
    ("audit", _step_audit),
]

PUBLISHED = ("dining_tables", "staff", "categories", "menu_items", "shifts", "orders", "order_items")

REPORT_SCHEMA = "step_no int, step string, passed boolean, rows bigint, rejected bigint, attempt int"


def nightly_run(
    spark: SparkSession, data_dir: str, run_root: str, clock: dt.datetime | None = None, stop_after: str | None = None
) -> DataFrame:
    """Run (or resume) the nightly job in ``run_root``; returns one report
    row per step plus a final 'publish' row."""
    run_root = run_root.rstrip("/")
    progress_path = f"{run_root}/_progress"
    records = {r["step"]: r for r in read_records(spark, progress_path)}
    attempt = 1 + max((r["attempt"] for r in records.values()), default=0)
    clock = clock or dt.datetime.fromisoformat(
        records.get("_clock", {}).get("clock") or dt.datetime.now().replace(microsecond=0).isoformat()
    )
    if "_clock" not in records:
        append_record(spark, progress_path, {"step": "_clock", "clock": clock.isoformat(), "attempt": attempt})
    raw = Tables(spark, data_dir)
    state_paths: dict[str, str] = {}
    for no, (name, fn) in enumerate(STEPS, start=1):
        if name in records:
            state_paths.update(records[name]["tables"])
            continue
        state = {t: spark.read.parquet(p) for t, p in state_paths.items()}
        result = fn(raw, state, clock)
        paths = {}
        for table, df in result.tables.items():
            path = f"{run_root}/steps/{no:02d}_{name}/{table}"
            df.write.mode("overwrite").parquet(path)
            paths[table] = path
        record = {"step": name, "step_no": no, "tables": paths, "passed": bool(result.passed), "rows": int(result.rows),
                  "rejected": int(result.rejected), "attempt": attempt}
        append_record(spark, progress_path, record)
        records[name] = record
        state_paths.update(paths)
        if stop_after == name:
            raise RunStopped(f"stopped after {name}")
    steps = [records[name] for name, _ in STEPS]
    all_passed = all(r["passed"] for r in steps)
    publish = records.get("publish")
    if publish is None:
        if all_passed:
            version = uuid.uuid4().hex[:12]
            publish_together(spark, f"{run_root}/published", {t: spark.read.parquet(state_paths[t]) for t in PUBLISHED}, version)
        publish = {"step": "publish", "step_no": len(STEPS) + 1, "passed": all_passed, "rows": len(PUBLISHED) if all_passed else 0,
                   "rejected": 0, "attempt": attempt, "tables": {}}
        append_record(spark, progress_path, publish)
    rows = [(r["step_no"], r["step"], r["passed"], r["rows"], r["rejected"], r["attempt"]) for r in [*steps, publish]]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def nightly_restaurant_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly job over the raw tables of ``data_dir``, in a fresh
    run folder under the shared checkpoint folder; returns the step report."""
    return nightly_run(spark, data_dir, work_dir(spark, "nightly"))


def restart_nightly_run(spark: SparkSession, data_dir: str, stop_after: str = "load_order_lines") -> DataFrame:
    """Rehearse a restart: stop the nightly run after ``stop_after`` and
    resume it in the same run folder. The report's ``attempt`` column shows
    which steps ran before and after the restart; each step runs once."""
    root = work_dir(spark, "nightly-restart")
    try:
        nightly_run(spark, data_dir, root, stop_after=stop_after)
    except RunStopped:
        pass
    return nightly_run(spark, data_dir, root)


def step_tables(spark: SparkSession, run_root: str) -> dict[str, DataFrame]:
    """The final table of each name produced by a run's steps."""
    records = [r for r in read_records(spark, f"{run_root.rstrip('/')}/_progress") if "step_no" in r and r["step"] != "publish"]
    latest: dict[str, str] = {}
    for r in sorted(records, key=lambda r: r["step_no"]):
        latest.update(r["tables"])
    return {t: spark.read.parquet(p) for t, p in latest.items()}
