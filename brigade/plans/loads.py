"""Loading batches into the stored tables.

Every load labels each input row ``inserted``, ``skipped`` or ``rejected``
with the first rule it breaks, and carries the batch decision ``batch_ok`` on
every row. The outcomes are computed once and checkpointed; the decision is
an action on the saved rows, and the ``*_into`` functions write the target
only when the whole batch passes, so a rejected batch leaves the previous
table untouched.

Rules that compare a row with other rows (repeated keys, parents that must
exist) are aggregations joined back by key; none of them uses a window over
the key, so a key with a very large share of the rows does not end up in a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.columns import (
    SALARY_TEXT,
    first_reason,
    full_name,
    line_total,
    ntz,
    parse_iso_date,
    parse_money_text,
    signed_hours,
    trimmed_length,
)
from brigade.model import DINING_TABLES, GUEST_ORDERS, HIRE_DATE_FLOOR, MENU_ITEMS, SHIFTS, STAFF, TABLE_STATUSES
from brigade.operators.batches import decide, outcome
from brigade.operators.conform import apply_defaults, conform
from brigade.operators.feed import earliest_per_key
from brigade.operators.keys import assign_dense_ids, flag_repeated, has_match, resolve_unique
from brigade.plans.common import Tables
from brigade.session import checkpointed
from brigade.sources.sinks import append_record, nothing_written, publish_together, published_paths, read_records, write_table


def _hire_floor():
    return F.lit(HIRE_DATE_FLOOR).cast("date")


def _staff_length_rules(first="first_name", last="last_name", role="role", phone="phone"):
    return (
        (trimmed_length(first) > 80)
        | (trimmed_length(last) > 80)
        | (trimmed_length(full_name(first, last)) > 160)
        | (trimmed_length(role) > 100)
        | (trimmed_length(phone) > 30)
    )


# ------------------------------------------------------------------ seating


def dining_table_outcomes(batch: DataFrame) -> DataFrame:
    rows = flag_repeated(batch, "table_number", "_dup")
    reason = first_reason(
        ("duplicate_number", F.col("_dup")),
        ("not_null", F.col("capacity").isNull()),
        ("capacity", F.col("capacity") <= 0),
        ("status", F.col("status").isNotNull() & ~F.col("status").isin(list(TABLE_STATUSES))),
    )
    out = rows.withColumn("reason", reason).withColumn("outcome", outcome(F.col("reason")))
    return out


def load_dining_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the raw seating batch into an empty seating table:
    one outcome row per batch row under the key and row checks."""
    out, _ = decide(dining_table_outcomes(Tables(spark, data_dir)["dining_tables"]))
    return out.select("table_id", "table_number", "outcome", "reason", "batch_ok")


def load_dining_tables_into(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, bool]:
    """Run the seating load and write ``target`` only when the batch passes."""
    frozen, ok = decide(dining_table_outcomes(Tables(spark, data_dir)["dining_tables"]))
    if ok:
        write_table(conform(frozen.select(*DINING_TABLES.column_names), DINING_TABLES), target)
    return frozen.select("table_id", "table_number", "outcome", "reason", "batch_ok"), ok


LOAD_DINING_TABLES_SQL = """
WITH d AS (SELECT *, COUNT(*) OVER (PARTITION BY table_number) AS n FROM dining_tables),
r AS (SELECT table_id, table_number,
        CASE WHEN n > 1 THEN 'duplicate_number'
             WHEN capacity IS NULL THEN 'not_null'
             WHEN capacity <= 0 THEN 'capacity'
             WHEN status IS NOT NULL AND status NOT IN ('Available', 'Occupied', 'Reserved', 'Out of Service') THEN 'status'
        END AS reason FROM d)
SELECT table_id, table_number, CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome, reason,
       (SELECT COUNT(*) FROM r WHERE reason IS NOT NULL) = 0 AS batch_ok
FROM r
"""


# ------------------------------------------------------------------ staff


def staff_outcomes(batch: DataFrame) -> DataFrame:
    rows = flag_repeated(batch, "phone", "_dup")
    reason = first_reason(
        ("duplicate_phone", F.col("_dup")),
        ("not_null", F.col("role").isNull() | F.col("salary").isNull() | F.col("hire_date").isNull()),
        ("length", _staff_length_rules()),
        ("hire_date", F.col("hire_date") <= _hire_floor()),
        ("salary", F.col("salary") < 0),
    )
    out = (
        rows.withColumn("full_name", full_name())
        .withColumn("reason", reason)
        .withColumn("outcome", outcome(F.col("reason")))
    )
    return out


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the raw staff batch: derived full names and the
    not-null, length, unique-phone and check rules."""
    out, _ = decide(staff_outcomes(Tables(spark, data_dir)["staff"]))
    return out.select("staff_id", "full_name", "outcome", "reason", "batch_ok")


def load_staff_into(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, bool]:
    frozen, ok = decide(staff_outcomes(Tables(spark, data_dir)["staff"]))
    if ok:
        write_table(frozen.select(*STAFF.column_names, "full_name"), target)
    return frozen.select("staff_id", "full_name", "outcome", "reason", "batch_ok"), ok


STAFF_RULES_SQL = """
        CASE WHEN {dup} THEN 'duplicate_phone'
             WHEN role IS NULL OR salary IS NULL OR hire_date IS NULL THEN 'not_null'
             WHEN length(rtrim(first_name)) > 80 OR length(rtrim(last_name)) > 80
                  OR length(rtrim(first_name || ' ' || last_name)) > 160
                  OR length(rtrim(role)) > 100 OR length(rtrim(phone)) > 30 THEN 'length'
             WHEN hire_date <= DATE '2026-01-01' THEN 'hire_date'
             WHEN salary < 0 THEN 'salary'
        END"""

LOAD_STAFF_SQL = f"""
WITH d AS (SELECT *, COUNT(phone) OVER (PARTITION BY phone) AS n FROM staff),
r AS (SELECT staff_id, first_name || ' ' || last_name AS full_name,
      {STAFF_RULES_SQL.format(dup="phone IS NOT NULL AND n > 1")} AS reason FROM d)
SELECT staff_id, full_name, CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome, reason,
       (SELECT COUNT(*) FROM r WHERE reason IS NOT NULL) = 0 AS batch_ok
FROM r
"""


def staff_intake_outcomes(intake: DataFrame, staff: DataFrame) -> DataFrame:
    """Outcomes of the hiring batch before new ids are assigned."""
    rows = has_match(intake, "phone", staff, flag="_known")
    rows = flag_repeated(rows, "phone", "_dup")
    rows = rows.withColumns(
        {
            "_salary": parse_money_text("salary"),
            "_hire": parse_iso_date("hire_date"),
        }
    )
    bad_value = (F.col("salary").isNotNull() & ~F.col("salary").rlike(SALARY_TEXT)) | (
        F.col("hire_date").isNotNull() & F.col("_hire").isNull()
    )
    reason = first_reason(
        ("duplicate_phone", F.col("_dup")),
        ("bad_value", bad_value),
        (
            "not_null",
            F.col("first_name").isNull()
            | F.col("last_name").isNull()
            | F.col("role").isNull()
            | F.col("_salary").isNull()
            | F.col("_hire").isNull(),
        ),
        ("length", _staff_length_rules()),
        ("hire_date", F.col("_hire") <= _hire_floor()),
        ("salary", F.col("_salary") < 0),
    )
    out = rows.withColumns(
        {
            "reason": F.when(~F.col("_known"), reason),
            "full_name": full_name(),
        }
    )
    out = out.withColumn("outcome", outcome(F.col("reason"), F.col("_known")))
    return out.select(
        "intake_id",
        "batch_no",
        "first_name",
        "last_name",
        "role",
        "phone",
        "full_name",
        F.col("_salary").alias("salary"),
        F.col("_hire").alias("hire_date"),
        "outcome",
        "reason",
    )


def staff_intake_with_ids(intake: DataFrame, staff: DataFrame) -> DataFrame:
    """Outcomes with new staff ids for inserted rows: the current largest id
    plus each row's rank by intake_id among the inserted rows."""
    out = staff_intake_outcomes(intake, staff)
    start_after = F.coalesce(staff.select(F.max("staff_id")).scalar(), F.lit(0))
    inserted = assign_dense_ids(out.where(F.col("outcome") == "inserted"), ["intake_id"], "staff_id", start_after)
    others = out.where(F.col("outcome") != "inserted").withColumn("staff_id", F.lit(None).cast("bigint"))
    return inserted.unionByName(others)


def load_staff_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the text hiring batch, insert people whose phone is new to
    staff under new ids, and reject rows that break the staff rules."""
    t = Tables(spark, data_dir)
    out, _ = decide(staff_intake_with_ids(t["staff_intake"], t["staff"]))
    return out.select("intake_id", "staff_id", "full_name", "salary", "hire_date", "outcome", "reason", "batch_ok")


def load_staff_intake_into(spark: SparkSession, data_dir: str, staff_table: str, target: str) -> tuple[DataFrame, bool]:
    """Append the inserted people to the staff table at ``staff_table``,
    writing the new state to ``target`` only when the batch passes. Returns
    only the rows really added, with their new ids."""
    t = Tables(spark, data_dir)
    staff = spark.read.parquet(staff_table)
    frozen, ok = decide(staff_intake_with_ids(t["staff_intake"], staff))
    added = frozen.where(F.col("outcome") == "inserted")
    if ok:
        write_table(staff.unionByName(added.select(*staff.columns)), target)
    return added.where(F.lit(ok)).select("intake_id", "staff_id", "full_name", "salary", "hire_date"), ok


LOAD_STAFF_INTAKE_SQL = """
WITH i AS (
  SELECT *, EXISTS (SELECT 1 FROM staff s WHERE s.phone = staff_intake.phone) AS known,
         COUNT(phone) OVER (PARTITION BY phone) AS n,
         CASE WHEN regexp_full_match(salary, '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(salary AS DECIMAL(10,2)) END AS psalary,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(hire_date AS DATE) END AS phire
  FROM staff_intake),
r AS (
  SELECT intake_id, first_name || ' ' || last_name AS full_name, psalary AS salary, phire AS hire_date, known,
    CASE WHEN known THEN NULL
         WHEN phone IS NOT NULL AND n > 1 THEN 'duplicate_phone'
         WHEN (salary IS NOT NULL AND NOT regexp_full_match(salary, '-?[0-9]+(\\.[0-9]{1,2})?'))
              OR (hire_date IS NOT NULL AND phire IS NULL) THEN 'bad_value'
         WHEN first_name IS NULL OR last_name IS NULL OR role IS NULL OR psalary IS NULL OR phire IS NULL THEN 'not_null'
         WHEN length(rtrim(first_name)) > 80 OR length(rtrim(last_name)) > 80
              OR length(rtrim(first_name || ' ' || last_name)) > 160
              OR length(rtrim(role)) > 100 OR length(rtrim(phone)) > 30 THEN 'length'
         WHEN phire <= DATE '2026-01-01' THEN 'hire_date'
         WHEN psalary < 0 THEN 'salary'
    END AS reason
  FROM i),
o AS (SELECT *, CASE WHEN known THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'inserted' END AS outcome FROM r)
SELECT intake_id,
       CASE WHEN outcome = 'inserted' THEN
         (SELECT COALESCE(MAX(staff_id), 0) FROM staff) + row_number() OVER (PARTITION BY outcome = 'inserted' ORDER BY intake_id)
       END AS staff_id,
       full_name, salary, hire_date, outcome, reason,
       (SELECT COUNT(*) FROM o WHERE outcome = 'rejected') = 0 AS batch_ok
FROM o
"""


# ------------------------------------------------------------------ menu


def menu_outcomes(batch: DataFrame, categories: DataFrame) -> DataFrame:
    rows = flag_repeated(batch, "name", "_dup")
    rows = has_match(rows, "category_id", categories, flag="_parent")
    reason = first_reason(
        ("duplicate_name", F.col("_dup")),
        ("not_null", F.col("price").isNull()),
        ("no_parent", ~F.col("_parent")),
        ("length", trimmed_length("name") > 120),
        ("price", F.col("price") < 0),
        ("calories", F.col("calories").isNotNull() & (F.col("calories") <= 0)),
    )
    out = rows.withColumn("reason", reason).withColumn("outcome", outcome(F.col("reason")))
    return out


def load_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the raw menu under its category parent, the unique
    name and the price and calorie checks."""
    t = Tables(spark, data_dir)
    out, _ = decide(menu_outcomes(t["menu_items"], t["categories"]))
    return out.select("item_id", "name", "outcome", "reason", "batch_ok")


def load_menu_items_into(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, bool]:
    t = Tables(spark, data_dir)
    frozen, ok = decide(menu_outcomes(t["menu_items"], t["categories"]))
    if ok:
        write_table(conform(frozen.select(*MENU_ITEMS.column_names), MENU_ITEMS), target)
    return frozen.select("item_id", "name", "outcome", "reason", "batch_ok"), ok


LOAD_MENU_ITEMS_SQL = """
WITH d AS (SELECT *, COUNT(*) OVER (PARTITION BY name) AS n,
                  EXISTS (SELECT 1 FROM categories c WHERE c.category_id = menu_items.category_id) AS parent
           FROM menu_items),
r AS (SELECT item_id, name,
        CASE WHEN n > 1 THEN 'duplicate_name'
             WHEN price IS NULL THEN 'not_null'
             WHEN NOT parent THEN 'no_parent'
             WHEN length(rtrim(name)) > 120 THEN 'length'
             WHEN price < 0 THEN 'price'
             WHEN calories IS NOT NULL AND calories <= 0 THEN 'calories'
        END AS reason FROM d)
SELECT item_id, name, CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome, reason,
       (SELECT COUNT(*) FROM r WHERE reason IS NOT NULL) = 0 AS batch_ok
FROM r
"""


# ------------------------------------------------------------------ shifts


def shift_outcomes(batch: DataFrame, staff: DataFrame) -> DataFrame:
    rows = has_match(batch, "staff_id", staff, flag="_parent")
    reason = first_reason(
        ("not_null", F.col("end_time").isNull()),
        ("no_parent", ~F.col("_parent")),
    )
    out = (
        rows.withColumn("hours_worked", signed_hours())
        .withColumn("reason", reason)
        .withColumn("outcome", outcome(F.col("reason")))
    )
    return out


def load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the shift batch as given, with signed hours worked; rows without
    an end time or a known employee are rejected."""
    t = Tables(spark, data_dir)
    out, _ = decide(shift_outcomes(t["shifts"], t["staff"]))
    return out.select("shift_id", "staff_id", "shift_date", "hours_worked", "outcome", "reason", "batch_ok")


def load_shifts_into(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, bool]:
    """Append the batch to the shift table at ``target`` when it passes; a
    replay of the same batch appends it again, as a plain insert does."""
    t = Tables(spark, data_dir)
    frozen, ok = decide(shift_outcomes(t["shifts"], t["staff"]))
    if ok:
        write_table(frozen.select(*SHIFTS.column_names, "hours_worked"), target, mode="append")
    return frozen.select("shift_id", "staff_id", "shift_date", "hours_worked", "outcome", "reason", "batch_ok"), ok


SIGNED_HOURS_SQL = """CAST(sign(end_time - start_time) * floor((abs(end_time - start_time) + 18000000) / 36000000) / 100 AS DECIMAL(4,2))"""

LOAD_SHIFTS_SQL = f"""
WITH r AS (
  SELECT shift_id, staff_id, shift_date, {SIGNED_HOURS_SQL} AS hours_worked,
    CASE WHEN end_time IS NULL THEN 'not_null'
         WHEN NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = shifts.staff_id) THEN 'no_parent'
    END AS reason
  FROM shifts)
SELECT shift_id, staff_id, shift_date, hours_worked,
       CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome, reason,
       (SELECT COUNT(*) FROM r WHERE reason IS NOT NULL) = 0 AS batch_ok
FROM r
"""


# ------------------------------------------------------------------ order lines


def order_line_outcomes(order_items: DataFrame, guest_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """One row per (order_id, item_id): its first entry, checked, and
    ``_bad``, the number of the key's input rows (kept or skipped) that break
    a rule; the batch decision covers every input row."""
    rows = has_match(order_items, "item_id", menu_items, flag="_item")
    rows = has_match(rows.repartition("order_id"), "order_id", guest_orders, flag="_order")
    reason = first_reason(
        ("not_null", F.col("unit_price").isNull()),
        ("quantity", F.col("quantity") <= 0),
        ("no_order", ~F.col("_order")),
        ("no_item", ~F.col("_item")),
    )
    rows = rows.withColumn("reason", reason)
    kept = rows.groupBy("order_id", "item_id").agg(
        F.min_by(F.struct("quantity", "unit_price", "received_at", "reason"), F.col("received_at")).alias("_row"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
    )
    kept = kept.select("order_id", "item_id", "_row.quantity", "_row.unit_price", "_row.received_at", "_row.reason", "_bad")
    return kept.withColumn("line_total", line_total()).withColumn("outcome", outcome(F.col("reason")))


LINE_COLUMNS = ["order_id", "item_id", "quantity", "unit_price", "line_total", "received_at"]


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines under the (order, item) key, first entry kept, with
    exact line totals and parent checks."""
    t = Tables(spark, data_dir)
    out, _ = decide(order_line_outcomes(t["order_items"], t["guest_orders"], t["menu_items"]), F.col("_bad") > 0)
    return out.select(*LINE_COLUMNS, "outcome", "reason", "batch_ok")


def load_order_lines_into(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, bool]:
    """Insert the batch's new keys into the line table at ``target`` (created
    when absent) when the batch passes; a replay adds nothing."""
    t = Tables(spark, data_dir)
    frozen, ok = decide(order_line_outcomes(t["order_items"], t["guest_orders"], t["menu_items"]), F.col("_bad") > 0)
    if ok:
        new = frozen.where(F.col("outcome") == "inserted").select(*LINE_COLUMNS)
        try:
            existing = spark.read.parquet(target).select("order_id", "item_id")
            new = checkpointed(new.join(existing, ["order_id", "item_id"], "left_anti"))
        except AnalysisException as exc:
            if not nothing_written(exc):  # a missing table simply has no keys yet
                raise
        write_table(new, target, mode="append")
    return frozen.select(*LINE_COLUMNS, "outcome", "reason", "batch_ok"), ok


LOAD_ORDER_LINES_SQL = """
WITH r AS (
  SELECT *, CASE WHEN unit_price IS NULL THEN 'not_null'
                 WHEN quantity <= 0 THEN 'quantity'
                 WHEN NOT EXISTS (SELECT 1 FROM guest_orders g WHERE g.order_id = order_items.order_id) THEN 'no_order'
                 WHEN NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.item_id = order_items.item_id) THEN 'no_item'
            END AS reason
  FROM order_items),
k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY received_at) = 1)
SELECT order_id, item_id, quantity, unit_price,
       TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS line_total, received_at,
       CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome, reason,
       (SELECT COUNT(*) FROM r WHERE reason IS NOT NULL) = 0 AS batch_ok
FROM k
"""


def line_intake_outcomes(line_intake: DataFrame, menu_items: DataFrame, order_items: DataFrame, guest_orders: DataFrame) -> DataFrame:
    rows = resolve_unique(line_intake, menu_items, "item_name", "name", "item_id", "item_id", "_matches")
    rows = has_match(rows, "order_id", guest_orders, flag="_order")
    reason = first_reason(
        ("ambiguous_name", F.col("_matches") > 1),
        ("not_null", F.col("item_id").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull()),
        ("quantity", F.col("quantity") <= 0),
        ("no_order", ~F.col("_order")),
    )
    rows = rows.withColumn("reason", reason)
    # Only the batch's own orders matter in the far larger line table.
    stored = order_items.join(line_intake.select("order_id").distinct(), "order_id", "left_semi")
    rows = has_match(rows, ["order_id", "item_id"], stored, flag="_in_target")
    firsts = (
        rows.where(F.col("reason").isNull())
        .groupBy("order_id", "item_id")
        .agg(F.min("intake_id").alias("_first"))
    )
    rows = rows.join(firsts, ["order_id", "item_id"], "left")
    skipped = F.col("_in_target") | (F.col("intake_id") != F.col("_first"))
    out = rows.withColumn("line_total", line_total()).withColumn("outcome", outcome(F.col("reason"), skipped))
    return out


def load_line_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve intake lines' item names to ids and insert their new keys into
    the line table, skipping keys already present or earlier in the batch."""
    t = Tables(spark, data_dir)
    out, _ = decide(line_intake_outcomes(t["line_intake"], t["menu_items"], t["order_items"], t["guest_orders"]))
    return out.select("intake_id", "order_id", "item_id", "line_total", "outcome", "reason", "batch_ok")


def load_line_intake_into(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, bool]:
    """Append the inserted intake lines to a copy of the line table at
    ``target`` when the batch passes."""
    t = Tables(spark, data_dir)
    frozen, ok = decide(line_intake_outcomes(t["line_intake"], t["menu_items"], t["order_items"], t["guest_orders"]))
    if ok:
        new = frozen.where(F.col("outcome") == "inserted").select(
            "order_id", "item_id", "quantity", "unit_price", F.localtimestamp().alias("received_at")
        )
        write_table(t["order_items"].unionByName(new), target)
    return frozen.select("intake_id", "order_id", "item_id", "line_total", "outcome", "reason", "batch_ok"), ok


LOAD_LINE_INTAKE_SQL = """
WITH names AS (SELECT name, COUNT(*) AS matches, MIN(item_id) AS item_id FROM menu_items WHERE name IS NOT NULL GROUP BY name),
r AS (
  SELECT li.intake_id, li.order_id, CASE WHEN n.matches = 1 THEN n.item_id END AS item_id, li.quantity, li.unit_price,
    CASE WHEN n.matches > 1 THEN 'ambiguous_name'
         WHEN n.matches IS NULL OR n.matches <> 1 OR li.quantity IS NULL OR li.unit_price IS NULL THEN 'not_null'
         WHEN li.quantity <= 0 THEN 'quantity'
         WHEN NOT EXISTS (SELECT 1 FROM guest_orders g WHERE g.order_id = li.order_id) THEN 'no_order'
    END AS reason
  FROM line_intake li LEFT JOIN names n ON n.name = li.item_name),
f AS (SELECT order_id, item_id, MIN(intake_id) AS first FROM r WHERE reason IS NULL GROUP BY 1, 2),
o AS (
  SELECT r.*, CASE WHEN r.reason IS NOT NULL THEN 'rejected'
                   WHEN EXISTS (SELECT 1 FROM order_items x WHERE x.order_id = r.order_id AND x.item_id = r.item_id) THEN 'skipped'
                   WHEN r.intake_id <> f.first THEN 'skipped'
                   ELSE 'inserted' END AS outcome
  FROM r LEFT JOIN f ON f.order_id = r.order_id AND f.item_id = r.item_id)
SELECT intake_id, order_id, item_id,
       TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS line_total, outcome, reason,
       (SELECT COUNT(*) FROM o WHERE outcome = 'rejected') = 0 AS batch_ok
FROM o
"""


# ------------------------------------------------------------------ batches over time


def incremental_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily arrival batch of order lines: rows, keys inserted for the
    first time and keys skipped because an earlier batch inserted them.

    A key is inserted by the batch of its earliest arrival, so the report is
    computed set-wise from per-(key, day) counts; ``run_incremental_line_load``
    performs the same load batch by batch with a resumable progress log."""
    items = Tables(spark, data_dir)["order_items"]
    per_key_day = items.groupBy("order_id", "item_id", F.to_date("received_at").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first_day = per_key_day.groupBy("order_id", "item_id").agg(F.min("batch_date").alias("batch_date"))
    per_batch = per_key_day.groupBy("batch_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("keys")
    )
    inserted = first_day.groupBy("batch_date").agg(F.count(F.lit(1)).alias("inserted"))
    return per_batch.join(inserted, "batch_date", "left").select(
        "batch_date",
        "rows",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        (F.col("keys") - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("skipped"),
    )


INCREMENTAL_LINE_LOAD_SQL = """
WITH kd AS (SELECT order_id, item_id, CAST(received_at AS DATE) AS batch_date, COUNT(*) AS n FROM order_items GROUP BY 1, 2, 3),
fd AS (SELECT order_id, item_id, MIN(batch_date) AS batch_date FROM kd GROUP BY 1, 2),
pb AS (SELECT batch_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS keys FROM kd GROUP BY 1),
ins AS (SELECT batch_date, COUNT(*) AS inserted FROM fd GROUP BY 1)
SELECT pb.batch_date, pb.rows, CAST(COALESCE(ins.inserted, 0) AS BIGINT) AS inserted,
       CAST(pb.keys - COALESCE(ins.inserted, 0) AS BIGINT) AS skipped
FROM pb LEFT JOIN ins USING (batch_date)
"""


LOADED_LINES = "order_id bigint, item_id bigint, quantity int, unit_price decimal(10,2), received_at timestamp_ntz, batch_date date"


def run_incremental_line_load(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load order lines into ``target`` one arrival day at a time.

    Each batch keeps the first entry of each key, skips keys that earlier days
    hold and writes the rest as its day's partition. A progress record follows, so
    a restarted run resumes after the last completed batch; one that was cut off
    before its record is written again in the same place. Returns the per-batch report.
    """
    progress = f"{target.rstrip('/')}/_progress"
    lines_path = f"{target.rstrip('/')}/lines"
    items = Tables(spark, data_dir)["order_items"]
    key = ["order_id", "item_id"]
    done = {r["batch_date"]: r for r in read_records(spark, progress)}
    # One row per arrival day: bounded by the calendar, not by the data.
    days = [r.day for r in items.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        if day.isoformat() in done:
            continue
        start, end = (F.lit(d).cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1)))
        batch = items.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        new = candidates = earliest_per_key(batch, key, "received_at", ["quantity", "unit_price", "received_at"])
        try:
            earlier = spark.read.schema(LOADED_LINES).parquet(lines_path).where(F.col("batch_date") < F.lit(day))
            new = candidates.join(earlier.select(*key), key, "left_anti")
        except AnalysisException as exc:
            if not nothing_written(exc):
                raise
        new = checkpointed(new)
        new.write.mode("overwrite").parquet(f"{lines_path}/batch_date={day}")
        inserted = new.count()
        record = {"batch_date": day.isoformat(), "rows": batch.count(), "inserted": inserted, "skipped": candidates.count() - inserted}
        append_record(spark, progress, record)
        done[day.isoformat()] = record
    rows = [(dt.date.fromisoformat(k), v["rows"], v["inserted"], v["skipped"]) for k, v in sorted(done.items())]
    return spark.createDataFrame(rows, "batch_date date, rows bigint, inserted bigint, skipped bigint")


def intake_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intake batch of the staff and line intake loads: rows inserted,
    skipped and rejected."""
    t = Tables(spark, data_dir)
    staff = staff_intake_outcomes(t["staff_intake"], t["staff"]).select(F.lit("staff_intake").alias("source"), "batch_no", "outcome")
    lines = line_intake_outcomes(t["line_intake"], t["menu_items"], t["order_items"], t["guest_orders"]).select(
        F.lit("line_intake").alias("source"), "batch_no", "outcome"
    )
    return staff.unionByName(lines).groupBy("source", "batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )


# ------------------------------------------------------------------ orders


ORDER_RESULT = ("source_id", "order_id", "table_id", "staff_id", "ordered_at", "status", "total_amount", "outcome", "reason")


def order_outcomes(batch: DataFrame, dining_tables: DataFrame, staff: DataFrame, load_time: dt.datetime | None = None, start_after: int = 0) -> DataFrame:
    """Outcomes of an order batch (source_id, table_number, phone and any of the
    order table's columns) whose tables and staff are given by natural key.

    Columns that the batch omits get their defaults, with ``load_time`` for
    ``ordered_at`` (now, if not given). Inserted orders are numbered by source_id."""
    rows = resolve_unique(batch, dining_tables, "table_number", "table_number", "table_id", "table_id", "_tables")
    rows = resolve_unique(rows, staff, "phone", "phone", "staff_id", "staff_id", "_staff")
    rows = apply_defaults(rows.withColumn("order_id", F.lit(None).cast("bigint")), GUEST_ORDERS, {"ordered_at": ntz(load_time)} if load_time else None)
    reason = first_reason(
        ("ambiguous", (F.col("_tables") > 1) | (F.col("_staff") > 1)),
        ("not_null", F.col("table_id").isNull() | F.col("staff_id").isNull()),
    )
    out = rows.withColumn("reason", reason).withColumn("outcome", outcome(F.col("reason"))).select(*ORDER_RESULT)
    inserted = assign_dense_ids(out.where("outcome = 'inserted'").drop("order_id"), ["source_id"], "order_id", start_after)
    return inserted.select(*ORDER_RESULT).unionByName(out.where("outcome <> 'inserted'"))


def load_order_batch(batch: DataFrame, dining_tables: DataFrame, staff: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Load an order batch into an empty order table: one outcome row per batch row."""
    return decide(order_outcomes(batch, dining_tables, staff, load_time))[0]


def append_order_batch(
    batch: DataFrame, dining_tables: DataFrame, staff: DataFrame, root: str, version: str, load_time: dt.datetime | None = None
) -> tuple[DataFrame, bool]:
    """Append the batch's orders to the order table published under ``root``, as
    a new version, when no row is rejected. New ids follow the stored ones."""
    spark = batch.sparkSession
    columns = [c for c in ORDER_RESULT if c not in ("source_id", "outcome", "reason")]
    stored = published_paths(spark, root)
    orders = spark.read.parquet(stored["orders"]) if stored else None
    last = (orders.agg(F.max("order_id")).first()[0] or 0) if stored else 0
    out, ok = decide(order_outcomes(batch, dining_tables, staff, load_time, last))
    if ok:
        new = out.select(*columns)
        publish_together(spark, root, {"orders": orders.unionByName(new) if stored else new}, version)
    return out, ok


# ------------------------------------------------------------------ rejections across loads


def _key_text(*cols: str):
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    out = [parts[0]]
    for p in parts[1:]:
        out += [F.lit("|"), p]
    return F.concat(*out)


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input row a load rejects, with the load, the row's key as text
    (``order_id|item_id`` for order lines) and the first rule it breaks, so
    the source data can be fixed before the next run."""
    t = Tables(spark, data_dir)
    parts = [
        ("load_dining_tables", dining_table_outcomes(t["dining_tables"]), ("table_id",)),
        ("load_staff", staff_outcomes(t["staff"]), ("staff_id",)),
        ("load_menu_items", menu_outcomes(t["menu_items"], t["categories"]), ("item_id",)),
        ("load_shifts", shift_outcomes(t["shifts"], t["staff"]), ("shift_id",)),
        ("load_order_lines", order_line_outcomes(t["order_items"], t["guest_orders"], t["menu_items"]), ("order_id", "item_id")),
        ("load_staff_intake", staff_intake_outcomes(t["staff_intake"], t["staff"]), ("intake_id",)),
        (
            "load_line_intake",
            line_intake_outcomes(t["line_intake"], t["menu_items"], t["order_items"], t["guest_orders"]),
            ("intake_id",),
        ),
    ]
    frames = [
        out.where(F.col("outcome") == "rejected").select(F.lit(name).alias("load"), _key_text(*key).alias("row_key"), "reason")
        for name, out, key in parts
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def _rejected_sql(name: str, sql: str, key: str) -> str:
    return f"SELECT '{name}' AS load, {key} AS row_key, reason FROM ({sql}) WHERE outcome = 'rejected'"


LOAD_REJECTIONS_SQL = "\nUNION ALL\n".join(
    [
        _rejected_sql("load_dining_tables", LOAD_DINING_TABLES_SQL, "CAST(table_id AS VARCHAR)"),
        _rejected_sql("load_staff", LOAD_STAFF_SQL, "CAST(staff_id AS VARCHAR)"),
        _rejected_sql("load_menu_items", LOAD_MENU_ITEMS_SQL, "CAST(item_id AS VARCHAR)"),
        _rejected_sql("load_shifts", LOAD_SHIFTS_SQL, "CAST(shift_id AS VARCHAR)"),
        _rejected_sql("load_order_lines", LOAD_ORDER_LINES_SQL, "CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR)"),
        _rejected_sql("load_staff_intake", LOAD_STAFF_INTAKE_SQL, "CAST(intake_id AS VARCHAR)"),
        _rejected_sql("load_line_intake", LOAD_LINE_INTAKE_SQL, "CAST(intake_id AS VARCHAR)"),
    ]
)


INTAKE_BATCH_REPORT_SQL = f"""
WITH s AS (SELECT i.batch_no, o.outcome FROM ({LOAD_STAFF_INTAKE_SQL}) o JOIN staff_intake i USING (intake_id)),
l AS (SELECT i.batch_no, o.outcome FROM ({LOAD_LINE_INTAKE_SQL}) o JOIN line_intake i USING (intake_id)),
u AS (SELECT 'staff_intake' AS source, * FROM s UNION ALL SELECT 'line_intake', * FROM l)
SELECT source, batch_no, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       COUNT(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       COUNT(*) FILTER (WHERE outcome = 'rejected') AS rejected
FROM u GROUP BY source, batch_no
"""
