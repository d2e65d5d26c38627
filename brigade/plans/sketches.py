"""Approximate statistics with stated error bounds.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches, via
``hll_sketch_agg``): each task builds a small sketch per group and only the
sketches are shuffled. Small sets stay in the sketch's exact list mode, so a
handful of values is counted exactly. Quantiles use ``percentile_approx``,
whose partial aggregates are also mergeable digests with a rank error of
1 / accuracy. Frequent items come from ``approx_top_k``, whose sketches hold a
fixed number of items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.columns import wrapped_hours
from brigade.operators.feed import current_orders
from brigade.plans.common import Tables

# log2 of the sketch size: relative standard error about 1.04 / 2**(14/2) = 0.8%,
# so the 5% bound is more than six standard errors away.
HLL_LG_K = 14
# Rank error of percentile_approx is 1 / accuracy = 0.01%, well inside 1%.
QUANTILE_ACCURACY = 10_000
# Items a frequent-items sketch tracks. Its counts are off by at most 0.03% of all lines.
ITEMS_TRACKED = 12_288


def approx_distinct(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("bigint")


def approx_distinct_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct menu items sold per day (lines of current orders),
    with the exact number of lines."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("ordered_at",)).where(F.col("ordered_at").isNotNull())
    lines = t["order_items"].select("order_id", "item_id").join(orders, "order_id")
    return lines.groupBy(F.to_date("ordered_at").alias("sale_date")).agg(
        approx_distinct("item_id").alias("distinct_items"), F.count(F.lit(1)).alias("lines")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of paid order totals per quarter."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("ordered_at", "status", "total_amount"))
    paid = cur.where((F.col("status") == "Paid") & F.col("ordered_at").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = paid.groupBy(F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return agg.select(
        "year", "quarter", "orders", *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_items(spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Menu items on at least ``share`` of a quarter's order lines.

    Each task keeps a frequent-items sketch per quarter, and only the sketches
    are shuffled, so memory follows ``tracked`` and not the number of items.
    Counts are too high by at most 3.5 / 4 * 3 / ``tracked`` of the quarter's
    lines, and exact while a quarter has no more items than that."""
    t = Tables(spark, data_dir)
    orders = current_orders(t["guest_orders"], columns=("ordered_at",)).where(F.col("ordered_at").isNotNull())
    lines = t["order_items"].select("order_id", "item_id").join(orders, "order_id")
    # Fewer than 2 / share items can reach the share, errors included.
    most = min(tracked, math.ceil(2 / share))
    per_quarter = lines.groupBy(F.year("ordered_at").alias("year"), F.quarter("ordered_at").alias("quarter")).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(item_id, {most}, {tracked})").alias("_top")
    )
    return (
        per_quarter.select("year", "quarter", "_n", F.inline("_top").alias("item_id", "lines"))
        .where(F.col("lines") >= F.lit(share) * F.col("_n"))
        .select("year", "quarter", "item_id", "lines")
    )


def approx_shift_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of wrapped shift hours per staff role."""
    t = Tables(spark, data_dir)
    shifts = t["shifts"].where(F.col("end_time").isNotNull()).withColumn("hours", wrapped_hours())
    with_role = shifts.join(t["staff"].select("staff_id", "role"), "staff_id")
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return with_role.groupBy("role").agg(F.count(F.lit(1)).alias("shifts"), q.alias("_q")).select(
        "role", "shifts", F.col("_q")[0].cast("decimal(4,2)").alias("p50"), F.col("_q")[1].cast("decimal(4,2)").alias("p90")
    )


def approx_tables_per_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct seating tables each employee served (current orders)."""
    t = Tables(spark, data_dir)
    cur = current_orders(t["guest_orders"], columns=("staff_id", "table_id"))
    return cur.groupBy("staff_id").agg(F.count(F.lit(1)).alias("orders"), approx_distinct("table_id").alias("tables"))


def menu_item_pairs(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of menu items found together in at least ``min_share`` of the
    orders with lines (rounded up, and at least 2 orders).

    A pair can only be that frequent if both of its items are, so baskets
    are first cut down to frequent items. There are at most (total basket
    entries) / (minimum support) of those, about 1 / min_share times the
    average basket size, a bound that does not grow with the number of
    orders. Pairs are formed only from the frequent items of each basket."""
    baskets = Tables(spark, data_dir)["order_items"].select("order_id", "item_id").distinct()
    n = baskets.select(F.count_distinct("order_id")).scalar()
    min_orders = F.greatest(F.lit(2), F.ceil(n * F.lit(min_share)))
    frequent = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("_orders")).where(F.col("_orders") >= min_orders)
    kept = baskets.join(frequent.select("item_id"), "item_id")
    a = kept.select("order_id", F.col("item_id").alias("item_a"))
    b = kept.select("order_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "order_id").where(F.col("item_a") < F.col("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    return counted.withColumn("support", F.col("orders").cast("double") / n.cast("double"))


MENU_ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM order_items),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT item_a, item_b, orders, orders / n.n AS support
FROM p, n WHERE orders >= greatest(2, ceil(n.n * 0.001))
"""


APPROX_TOP_ITEMS_SQL = """
WITH cur AS (SELECT order_id, ordered_at FROM guest_orders
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1),
per_item AS (
  SELECT CAST(year(c.ordered_at) AS INTEGER) AS year, CAST(quarter(c.ordered_at) AS INTEGER) AS quarter,
         l.item_id, COUNT(*) AS lines
  FROM order_items l JOIN cur c USING (order_id) WHERE c.ordered_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, quarter, item_id, lines FROM per_item
QUALIFY lines >= 0.01 * SUM(lines) OVER (PARTITION BY year, quarter)
"""
