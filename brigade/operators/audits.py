"""Data-quality audits driven by the table specs.

A database stops at the first bad row; these audits instead return every
violation as a table, so a whole dataset can be checked in one job and the
results counted, stored or used to gate a publish.

Row-level rules (required columns, named checks, text limits, overflow) are
evaluated together in a single scan of each table: every row yields an array
of the violations it has, which is exploded. Key and relation audits need an
aggregation; they pre-aggregate per key value before shuffling so that a hot
key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.model import RELATIONS, SPECS, Relation, TableSpec, row_key_columns

ROW_AUDITS = ("not_null", "checks", "type_bounds")


def row_key(table: str) -> Column:
    """The audited row's identity as text: its first column, or its composite
    key joined by '|'."""
    parts = [F.col(c).cast("string") for c in row_key_columns(table)]
    if len(parts) == 1:
        return parts[0]
    joined = [parts[0]]
    for p in parts[1:]:
        joined += [F.lit("|"), p]
    return F.concat(*joined)


def _sql_text(value: str | None) -> str:
    return "CAST(NULL AS STRING)" if value is None else "'" + value.replace("'", "''") + "'"


class RowRule(NamedTuple):
    """A rule that each row keeps or breaks by itself."""

    audit: str
    detail: str
    problem: str | None
    failed: str  # SQL; NULL counts as kept


def row_rules(spec: TableSpec, audits: Sequence[str] = ROW_AUDITS) -> list[RowRule]:
    """The row rules of a table."""
    rules: list[RowRule] = []
    if "not_null" in audits:
        rules += [RowRule("not_null", c, None, f"`{c}` IS NULL") for c in spec.required]
    if "checks" in audits:
        # A check fails only when its predicate is FALSE; NULL passes.
        rules += [RowRule("checks", ch.name, None, f"NOT ({ch.predicate})") for ch in spec.checks]
    if "type_bounds" in audits:
        rules += [RowRule("type_bounds", c, "too_long", f"char_length(rtrim(`{c}`)) > {n}") for c, n in spec.text_limits]
        rules += [RowRule("type_bounds", name, "too_long", f"char_length(rtrim({sql})) > {n}") for name, sql, n in spec.derived_text]
        if spec.name == "order_items":
            product = "(CAST(quantity AS DECIMAL(10,0)) * unit_price)"
            failed = f"{product} IS NOT NULL AND try_cast({product} AS DECIMAL(10,2)) IS NULL"
            rules.append(RowRule("type_bounds", "line_total", "overflow", failed))
    return rules


def _violation_sql(rule: RowRule) -> str:
    """A struct naming the rule when the row breaks it, else NULL."""
    struct = f"named_struct('audit', {_sql_text(rule.audit)}, 'detail', {_sql_text(rule.detail)}, 'problem', {_sql_text(rule.problem)})"
    return f"IF(coalesce(({rule.failed}), false), {struct}, NULL)"


def _hit_rows(df: DataFrame, spec: TableSpec, audits: Sequence[str]) -> DataFrame:
    """(table_name, row_key, _v) per rule hit, in one projection. The rules
    are one SQL expression (a single call into Spark however many rules the
    table has); the array of violated rules is exploded directly, and an
    empty array yields no row."""
    hits = F.expr("array_compact(array(" + ", ".join(map(_violation_sql, row_rules(spec, audits))) + "))")
    return df.select(F.lit(spec.name).alias("table_name"), row_key(spec.name).alias("row_key"), F.explode(hits).alias("_v"))


def _unpacked(hits: DataFrame) -> DataFrame:
    return hits.select(
        F.col("_v.audit").alias("audit"),
        "table_name",
        "row_key",
        F.col("_v.detail").alias("detail"),
        F.col("_v.problem").alias("problem"),
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_rows(tables: Mapping[str, DataFrame], audits: Sequence[str] = ROW_AUDITS) -> DataFrame:
    """Distinct row-level violations over every stored table given."""
    frames = [_hit_rows(df, SPECS[name], audits) for name, df in tables.items() if row_rules(SPECS[name], audits)]
    return _unpacked(_union(frames)).distinct()


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values that occur on more than one row, for the primary and unique
    keys of one table. NULL key parts never collide."""
    frames = []
    for key in spec.all_keys:
        cols = list(key)
        parts = [F.col(c).cast("string") for c in cols]
        value = parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
        frames.append(
            df.select(*cols)
            .dropna(subset=cols)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(spec.name).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                value.alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def audit_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(df, SPECS[name]) for name, df in tables.items() if SPECS[name].all_keys])


def missing_parents(child: DataFrame, parent: DataFrame, rel: Relation) -> DataFrame:
    """Child key values with no parent row, with the number of child rows holding each."""
    counts = (
        child.select(F.col(rel.column).alias("missing_key"))
        .where(F.col("missing_key").isNotNull())
        .groupBy("missing_key")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(rel.parent_column).alias("missing_key")).distinct()
    return counts.join(parents, "missing_key", "left_anti").select(
        F.lit(rel.name).alias("relation"), F.col("missing_key").cast("bigint").alias("missing_key"), "child_rows"
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame], relations: Sequence[Relation] = RELATIONS) -> DataFrame:
    return _union([missing_parents(tables[r.child], tables[r.parent], r) for r in relations])


def _value_sql(spec: TableSpec, columns: Sequence[str]) -> str:
    """The fields ``a``, ``b`` and ``text`` that hold a key: up to two whole
    numbers as they are, anything else as text. All are NULL if a part is."""
    known = " AND ".join(f"`{c}` IS NOT NULL" for c in columns)
    if len(columns) <= 2 and all(isinstance(spec.schema[c].dataType, T.IntegralType) for c in columns):
        a, b = (f"IF({known}, CAST(`{c}` AS BIGINT), NULL)" for c in (columns[0], columns[-1]))
        text = "CAST(NULL AS STRING)"
    else:
        a = b = "CAST(NULL AS BIGINT)"
        text = "concat(" + ", '|', ".join(f"CAST(`{c}` AS STRING)" for c in columns) + ")"
    return f"'a', {a}, 'b', {b}, 'text', {text}"


def audit_summary(tables: Mapping[str, DataFrame], relations: Sequence[Relation] = RELATIONS) -> DataFrame:
    """Violation counts per (audit, table_name, detail) over the whole dataset.

    Each table is read once. Every row says what it adds to each audit: its
    key under the row rules it breaks, its value of each unique key, the
    parents it refers to, and the references it answers as a parent. Counting
    these notes by (rule, value), combined in each task before the shuffle,
    settles every audit at once: a broken row rule counts each key once, a
    unique key must not count two rows, and a reference needs a parent. Rules
    travel as numbers and get their names at the end.
    """
    names: list[tuple[str, str, str]] = []
    notes: dict[str, list[str]] = {name: [] for name in tables}

    def add(audit: str, table: str, detail: str) -> int:
        names.append((audit, table, detail))
        return len(names) - 1

    def note(table: str, rule: int, columns: Sequence[str], condition: str, parent: bool = False) -> None:
        struct = f"named_struct('rule', {rule}, {_value_sql(SPECS[table], columns)}, 'parent', {str(parent).lower()})"
        notes[table].append(f"IF({condition}, {struct}, NULL)")

    def known(columns: Sequence[str]) -> str:
        return " AND ".join(f"`{c}` IS NOT NULL" for c in columns)

    for table in tables:
        for rule in row_rules(SPECS[table]):
            note(table, add(rule.audit, table, rule.detail), row_key_columns(table), f"coalesce(({rule.failed}), false)")
        for columns in SPECS[table].all_keys:
            note(table, add("unique", table, ",".join(columns)), columns, known(columns))
    for rel in relations:
        number = add("foreign_keys", rel.child, rel.name)
        note(rel.child, number, [rel.column], known([rel.column]))
        note(rel.parent, number, [rel.parent_column], known([rel.parent_column]), parent=True)

    noted = _union([df.selectExpr(f"inline(array_compact(array({', '.join(notes[table])})))") for table, df in tables.items() if notes[table]])
    values = noted.groupBy("rule", "a", "b", "text").agg(F.count_if(~F.col("parent")).alias("rows"), F.max("parent").alias("answered"))
    named = "array(" + ", ".join(f"named_struct('audit', '{a}', 'table_name', '{t}', 'detail', '{d}')" for a, t, d in names) + ")"
    audit = F.col("_name.audit")
    broken = (
        F.when(audit == "unique", F.col("rows") > 1)
        .when(audit == "foreign_keys", (F.col("rows") > 0) & ~F.col("answered"))
        .otherwise(True)
    )
    return (
        values.withColumn("_name", F.expr(f"{named}[rule]"))
        .where(broken)
        .groupBy("_name")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select("_name.audit", "_name.table_name", "_name.detail", "violations")
    )
