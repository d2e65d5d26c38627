"""Data-quality audits of the stored tables, and the raw schema profile.

Each audit returns every violation, not just the first; ``audit_summary``
counts them per audit, table and rule. The SQL statements beside each job
state the same rules for DuckDB and are generated from the same table specs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.model import RAW_TABLES, RELATIONS, SPECS, row_key_columns
from brigade.operators import audits as ops
from brigade.plans.common import Tables

AUDITED = ("dining_tables", "staff", "categories", "shifts", "menu_items", "guest_orders", "order_items")
TYPE_BOUND_TABLES = ("dining_tables", "staff", "categories", "menu_items", "guest_orders", "order_items")


def _tables(spark: SparkSession, data_dir: str, names=AUDITED) -> dict[str, DataFrame]:
    return Tables(spark, data_dir).subset(*names)


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NULL in a required column: one row per (table, row, column)."""
    hits = ops.audit_rows(_tables(spark, data_dir), ["not_null"])
    return hits.select("table_name", "row_key", F.col("detail").alias("column_name"))


def audit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that fails one of the named checks (FALSE fails, NULL passes)."""
    names = ("dining_tables", "staff", "menu_items", "guest_orders", "order_items")
    hits = ops.audit_rows(_tables(spark, data_dir, names), ["checks"])
    return hits.select("table_name", "row_key", F.col("detail").alias("rule"))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the primary and unique keys; NULLs never collide."""
    names = ("dining_tables", "staff", "categories", "shifts", "menu_items", "order_items")
    return ops.audit_unique(_tables(spark, data_dir, names))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key values with no parent row, over the model's relations."""
    return ops.audit_foreign_keys(_tables(spark, data_dir))


def audit_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text over its declared length and line totals that overflow money."""
    hits = ops.audit_rows(_tables(spark, data_dir, TYPE_BOUND_TABLES), ["type_bounds"])
    return hits.select("table_name", "row_key", F.col("detail").alias("column_name"), "problem")


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per audit, table and rule over the whole dataset."""
    return ops.audit_summary(_tables(spark, data_dir))


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULLs per declared column of every raw table, read with its
    declared schema; a missing, undeclared or retyped column fails the job.
    One aggregation per table computes all of its counts in a single scan."""
    t = Tables(spark, data_dir, validate=True)
    frames = []
    for spec in RAW_TABLES:
        df = t[spec.name]
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(spec.column_names)],
        )
        stacked = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c.name).alias("column_name"),
                        F.lit(spec.schema[c.name].dataType.simpleString()).alias("spark_type"),
                        F.col(f"n_{i}").alias("null_count"),
                    )
                    for i, c in enumerate(spec.columns)
                ]
            )
        )
        frames.append(counts.select(F.lit(spec.name).alias("table_name"), "row_count", stacked))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", "spark_type", "row_count", "null_count")


# ------------------------------------------------------------------ SQL statements of the same rules


def _sql_row_key(table: str) -> str:
    cols = row_key_columns(table)
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{name}' AS table_name, {_sql_row_key(name)} AS row_key, '{c}' AS column_name FROM {name} WHERE {c} IS NULL"
        for name in AUDITED
        for c in SPECS[name].required
    ]
    return f"SELECT DISTINCT * FROM (\n{_union(parts)}\n)"


def _failed_checks_sql() -> str:
    parts = [
        f"SELECT '{name}' AS table_name, {_sql_row_key(name)} AS row_key, '{ch.name}' AS rule FROM {name} "
        f"WHERE NOT COALESCE(({ch.predicate}), true)"
        for name in ("dining_tables", "staff", "menu_items", "guest_orders", "order_items")
        for ch in SPECS[name].checks
    ]
    return f"SELECT DISTINCT * FROM (\n{_union(parts)}\n)"


def _unique_sql() -> str:
    parts = []
    for name in ("dining_tables", "staff", "categories", "shifts", "menu_items", "order_items"):
        for key in SPECS[name].all_keys:
            cols = list(key)
            value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(
                f"SELECT '{name}' AS table_name, '{','.join(cols)}' AS key_name, {value} AS key_value, COUNT(*) AS occurrences "
                f"FROM {name} WHERE {not_null} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
            )
    return _union(parts)


def _foreign_keys_sql() -> str:
    parts = [
        f"SELECT '{r.name}' AS relation, CAST({r.column} AS BIGINT) AS missing_key, COUNT(*) AS child_rows FROM {r.child} c "
        f"WHERE {r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}) "
        f"GROUP BY {r.column}"
        for r in RELATIONS
    ]
    return _union(parts)


def _type_bounds_sql() -> str:
    parts = []
    for name in TYPE_BOUND_TABLES:
        spec = SPECS[name]
        for c, n in spec.text_limits:
            parts.append(
                f"SELECT '{name}' AS table_name, {_sql_row_key(name)} AS row_key, '{c}' AS column_name, 'too_long' AS problem "
                f"FROM {name} WHERE length(rtrim({c})) > {n}"
            )
        for dname, expr, n in spec.derived_text:
            expr_sql = expr.replace("concat(first_name, ' ', last_name)", "first_name || ' ' || last_name")
            parts.append(
                f"SELECT '{name}', {_sql_row_key(name)}, '{dname}', 'too_long' FROM {name} WHERE length(rtrim({expr_sql})) > {n}"
            )
    parts.append(
        f"SELECT 'order_items', {_sql_row_key('order_items')}, 'line_total', 'overflow' FROM order_items "
        "WHERE quantity IS NOT NULL AND unit_price IS NOT NULL "
        "AND TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) IS NULL"
    )
    return f"SELECT DISTINCT * FROM (\n{_union(parts)}\n)"


def _summary_sql() -> str:
    return f"""
SELECT 'not_null' AS audit, table_name, column_name AS detail, COUNT(*) AS violations FROM ({_not_null_sql()}) GROUP BY 2, 3
UNION ALL SELECT 'checks', table_name, rule, COUNT(*) FROM ({_failed_checks_sql()}) GROUP BY 2, 3
UNION ALL SELECT 'unique', table_name, key_name, COUNT(*) FROM ({_unique_sql()}) GROUP BY 2, 3
UNION ALL SELECT 'foreign_keys', split_part(relation, '.', 1), relation, COUNT(*) FROM ({_foreign_keys_sql()}) GROUP BY 2, 3
UNION ALL SELECT 'type_bounds', table_name, column_name, COUNT(*) FROM ({_type_bounds_sql()}) GROUP BY 2, 3
"""


def _profile_sql() -> str:
    parts = [
        f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, '{spec.schema[c.name].dataType.simpleString()}' AS spark_type, "
        f"COUNT(*) AS row_count, COUNT(*) - COUNT({c.name}) AS null_count FROM {spec.name}"
        for spec in RAW_TABLES
        for c in spec.columns
    ]
    return _union(parts)


AUDIT_NOT_NULL_SQL = _not_null_sql()
AUDIT_CHECKS_SQL = _failed_checks_sql()
AUDIT_UNIQUE_SQL = _unique_sql()
AUDIT_FOREIGN_KEYS_SQL = _foreign_keys_sql()
AUDIT_TYPE_BOUNDS_SQL = _type_bounds_sql()
AUDIT_SUMMARY_SQL = _summary_sql()
RAW_SCHEMA_PROFILE_SQL = _profile_sql()
