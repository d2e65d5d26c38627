"""Shared pieces of the jobs: loading the tables a job reads, and the SQL
fragments that state the two derived inputs most jobs start from (the
current state of each order and the first entry of each order line)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brigade.sources.tables import read_table

# The reporting date the nightly reports of the 2026 dataset use.
REPORT_AS_OF = dt.date(2026, 5, 15)

# Name of the menu item that the nightly corrections add to pending orders
# and mark unavailable.
HOUSE_ITEM = "House Flatbread"


class Tables:
    """Lazily read raw tables of one data folder, each at most once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, validate: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.validate)
        return self._cache[name]

    def subset(self, *names: str) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


# DuckDB statements that define the two shared inputs for the SQL checks.
CURRENT_ORDERS_CTE = """
cur AS (
    SELECT order_id, table_id, staff_id, ordered_at, status, total_amount, changed_at
    FROM guest_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
)"""

FIRST_LINES_CTE = """
lines AS (
    SELECT order_id, item_id, quantity, unit_price, received_at,
           TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS line_total,
           CAST(quantity AS DECIMAL(10,0)) * unit_price AS line_amount
    FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY received_at) = 1
)"""
