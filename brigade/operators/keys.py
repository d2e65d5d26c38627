"""Keys: repeated values, lookups by natural key and new surrogate ids.

Counting rows per key is done with an aggregation (partial counts combine
map-side) followed by a join back, never with a window partitioned by the
key: a window sends every row of a hot key to one task, while the join back
only ships one count row per repeated key. Joins are left to Spark's planner,
which broadcasts a side only when its estimated size is under the session's
threshold and otherwise shuffles (with adaptive skew splitting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.session import checkpointed, shuffle_partitions


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def flag_repeated(rows: DataFrame, key: str | Sequence[str], flag: str, count_col: str | None = None) -> DataFrame:
    """Add ``flag``: TRUE when the key value occurs on more than one row.

    NULL keys never collide. Only repeated key values travel to the join, so
    the join side is as small as the set of repeated values.
    """
    keys = _keys(key)
    counts = (
        rows.select(*keys)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    out = rows.join(counts, keys, "left").withColumn(flag, F.col("_n").isNotNull())
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col("_n"), F.lit(1)).cast("bigint"))
    return out.drop("_n")


def has_match(rows: DataFrame, key: str | Sequence[str], other: DataFrame, other_key: str | Sequence[str] | None = None, flag: str = "_found") -> DataFrame:
    """Add ``flag``: TRUE when the key value exists in ``other`` (a NULL key never does)."""
    keys = _keys(key)
    okeys = _keys(other_key) if other_key else keys
    present = other.select(*[F.col(o).alias(k) for o, k in zip(okeys, keys)]).dropna().distinct().withColumn(flag, F.lit(True))
    return rows.join(present, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def resolve_unique(
    rows: DataFrame, lookup: DataFrame, on: str, natural_key: str, id_col: str, out_col: str, matches_col: str
) -> DataFrame:
    """Swap a natural key for its id: the id when exactly one lookup row
    matches, NULL when none or several do. ``matches_col`` holds the number of
    matching rows so that callers can reject ambiguous rows. Input rows are
    never dropped or multiplied."""
    grouped = (
        lookup.where(F.col(natural_key).isNotNull())
        .groupBy(F.col(natural_key).alias(on))
        .agg(F.count(F.lit(1)).alias(matches_col), F.min(id_col).alias("_id"))
    )
    return (
        rows.join(grouped, on, "left")
        .withColumn(matches_col, F.coalesce(F.col(matches_col), F.lit(0)))
        .withColumn(out_col, F.when(F.col(matches_col) == 1, F.col("_id")))
        .drop("_id")
    )


def assign_dense_ids(
    rows: DataFrame, order_by: Sequence[str], id_col: str, start_after: int | Column = 0, num_partitions: int | None = None
) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order, plus ``start_after``.

    ``order_by`` must be a total order (a unique key), so the ids depend only
    on the data, not on how it is partitioned. Instead of a global window
    (which would pull every row into one task) the rows are range-partitioned,
    sorted inside each partition and numbered locally; each partition's offset
    is the sum of the sizes of the partitions before it. The range bounds are
    sampled, so the partitioned rows are checkpointed to the shared checkpoint
    folder before numbering: a recomputation after a lost executor then sees
    the same partitions.
    """
    spark = rows.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    ranged = checkpointed(
        rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # One row per partition: at most n rows, so broadcasting it is bounded.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_seq").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_size").over(_all_rows_by("_part")) - F.col("_size")).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, ((start_after if isinstance(start_after, Column) else F.lit(start_after)) + F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1).cast("bigint")
    ).drop("_part", "_seq", "_first", "_offset")


def _all_rows_by(order_col: str):
    from pyspark.sql import Window

    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
