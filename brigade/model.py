"""Declarative description of the restaurant tables.

Every job in the package reads its rules from here instead of hard-coding
them: column types, which columns are required, text length limits, keys,
named row checks, defaults and the relations between tables. The generic
operators (audits, loads, cascading deletes) take a ``TableSpec`` or the
whole ``MODEL`` and know nothing about restaurants themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(dtype: str) -> T.DataType:
    """The Spark type of a declared type name (the short forms used here)."""
    if dtype.startswith("decimal("):
        precision, scale = dtype[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[dtype]


@dataclass(frozen=True)
class Col:
    """One declared column: Spark type in DDL form, NOT NULL flag and text limit."""

    name: str
    dtype: str
    required: bool = False
    max_chars: int | None = None


@dataclass(frozen=True)
class Check:
    """A named row rule as a Spark SQL predicate; a row fails only when it is FALSE."""

    name: str
    predicate: str


@dataclass(frozen=True)
class Relation:
    """A foreign key: ``child.column`` references ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade" or "restrict"

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    # Columns whose length limit applies to a derived text value (name -> SQL expression).
    derived_text: tuple[tuple[str, str, int], ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.dtype), not c.required) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def text_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_chars) for c in self.columns if c.max_chars]

    @property
    def all_keys(self) -> list[tuple[str, ...]]:
        keys = [self.primary_key] if self.primary_key else []
        return keys + list(self.unique_keys)

    def dtype(self, column: str) -> str:
        for c in self.columns:
            if c.name == column:
                return c.dtype
        raise KeyError(column)


# Status values accepted by the two status checks.
TABLE_STATUSES = ("Available", "Occupied", "Reserved", "Out of Service")
ORDER_STATUSES = ("Pending", "Served", "Paid", "Cancelled")

# Staff may only be hired after this date (rule chk_staff_hire_date).
HIRE_DATE_FLOOR = "2026-01-01"


def _in_list(column: str, values: tuple[str, ...]) -> str:
    quoted = ", ".join("'" + v + "'" for v in values)
    return f"{column} IN ({quoted})"


CATEGORIES = TableSpec(
    "categories",
    (
        Col("category_id", "int", required=True),
        Col("name", "string", required=True, max_chars=80),
        Col("description", "string"),
    ),
    primary_key=("category_id",),
    unique_keys=(("name",),),
)

DINING_TABLES = TableSpec(
    "dining_tables",
    (
        Col("table_id", "bigint", required=True),
        Col("table_number", "int", required=True),
        Col("capacity", "int", required=True),
        Col("status", "string", max_chars=20),
        Col("is_window_seat", "boolean"),
    ),
    primary_key=("table_id",),
    unique_keys=(("table_number",),),
    checks=(
        Check("chk_table_capacity", "capacity > 0"),
        Check("chk_table_status", _in_list("status", TABLE_STATUSES)),
    ),
    defaults={"status": "Available", "is_window_seat": False},
)

STAFF = TableSpec(
    "staff",
    (
        Col("staff_id", "bigint", required=True),
        Col("first_name", "string", required=True, max_chars=80),
        Col("last_name", "string", required=True, max_chars=80),
        Col("role", "string", required=True, max_chars=100),
        Col("phone", "string", max_chars=30),
        Col("salary", "decimal(10,2)", required=True),
        Col("hire_date", "date", required=True),
    ),
    primary_key=("staff_id",),
    unique_keys=(("phone",),),
    checks=(
        Check("chk_staff_hire_date", f"hire_date > DATE '{HIRE_DATE_FLOOR}'"),
        Check("chk_staff_salary_positive", "salary >= 0"),
    ),
    derived_text=(("full_name", "concat(first_name, ' ', last_name)", 160),),
)

SHIFTS = TableSpec(
    "shifts",
    (
        Col("shift_id", "bigint", required=True),
        Col("staff_id", "bigint", required=True),
        Col("shift_date", "date", required=True),
        Col("start_time", "bigint", required=True),
        Col("end_time", "bigint", required=True),
    ),
    primary_key=("shift_id",),
)

MENU_ITEMS = TableSpec(
    "menu_items",
    (
        Col("item_id", "bigint", required=True),
        Col("category_id", "int", required=True),
        Col("name", "string", required=True, max_chars=120),
        Col("price", "decimal(10,2)", required=True),
        Col("is_available", "boolean"),
        Col("calories", "int"),
    ),
    primary_key=("item_id",),
    unique_keys=(("name",),),
    checks=(
        Check("chk_menu_item_price", "price >= 0"),
        Check("chk_menu_calories", "calories IS NULL OR calories > 0"),
    ),
    defaults={"is_available": True},
)

GUEST_ORDERS = TableSpec(
    "guest_orders",
    (
        Col("order_id", "bigint", required=True),
        Col("table_id", "bigint", required=True),
        Col("staff_id", "bigint", required=True),
        Col("ordered_at", "timestamp_ntz"),
        Col("status", "string", max_chars=20),
        Col("total_amount", "decimal(10,2)"),
        Col("changed_at", "timestamp_ntz"),
        Col("received_at", "timestamp_ntz"),
    ),
    checks=(Check("chk_order_status", _in_list("status", ORDER_STATUSES)),),
    defaults={"ordered_at": F.localtimestamp, "status": "Pending", "total_amount": "0.00"},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Col("order_id", "bigint", required=True),
        Col("item_id", "bigint", required=True),
        Col("quantity", "int", required=True),
        Col("unit_price", "decimal(10,2)", required=True),
        Col("received_at", "timestamp_ntz"),
    ),
    primary_key=("order_id", "item_id"),
    checks=(Check("chk_order_items_quantity", "quantity > 0"),),
)

MENU_PATCHES = TableSpec(
    "menu_patches",
    (
        Col("seq", "bigint", required=True),
        Col("item_id", "bigint"),
        Col("column_name", "string"),
        Col("value", "string"),
        Col("submitted_at", "timestamp_ntz"),
    ),
    primary_key=("seq",),
)

STAFF_INTAKE = TableSpec(
    "staff_intake",
    (
        Col("intake_id", "bigint", required=True),
        Col("batch_no", "int"),
        Col("first_name", "string"),
        Col("last_name", "string"),
        Col("role", "string"),
        Col("phone", "string"),
        Col("salary", "string"),
        Col("hire_date", "string"),
    ),
    primary_key=("intake_id",),
)

LINE_INTAKE = TableSpec(
    "line_intake",
    (
        Col("intake_id", "bigint", required=True),
        Col("batch_no", "int"),
        Col("order_id", "bigint"),
        Col("item_name", "string"),
        Col("quantity", "int"),
        Col("unit_price", "decimal(10,2)"),
    ),
    primary_key=("intake_id",),
)

# The stored tables of the model, in load order (parents before children).
STORED_TABLES = (DINING_TABLES, STAFF, CATEGORIES, SHIFTS, MENU_ITEMS, GUEST_ORDERS, ORDER_ITEMS)

# Every raw table that arrives as a file.
RAW_TABLES = STORED_TABLES + (MENU_PATCHES, STAFF_INTAKE, LINE_INTAKE)

SPECS: dict[str, TableSpec] = {t.name: t for t in RAW_TABLES}

RELATIONS = (
    Relation("shifts", "staff_id", "staff", "staff_id", "cascade"),
    Relation("menu_items", "category_id", "categories", "category_id", "restrict"),
    Relation("guest_orders", "table_id", "dining_tables", "table_id", "restrict"),
    Relation("guest_orders", "staff_id", "staff", "staff_id", "restrict"),
    Relation("order_items", "order_id", "guest_orders", "order_id", "cascade"),
    Relation("order_items", "item_id", "menu_items", "item_id", "restrict"),
)


def row_key_columns(table: str) -> tuple[str, ...]:
    """Columns that identify a row in audit output: the key, or the first column."""
    spec = SPECS[table]
    if len(spec.primary_key) > 1:
        return spec.primary_key
    return (spec.columns[0].name,)
