"""Ordered computations inside a key without one task per key.

A window ``partitionBy(key).orderBy(ts)`` sorts every row of a key in one
task, which fails when one key (a busy table, a prolific employee) holds a
large share of the rows. These operators split each key's timeline into
buckets: the per-row work runs in windows over ``(key, bucket)`` (or in
map-side combined aggregates), and only one summary row per non-empty bucket
goes through a window over the key. The per-key window thus sees at most one
row per bucket of history, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import epoch_micros


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def label_bucket_sessions(
    buckets: DataFrame, key: str | Sequence[str], bucket: str, first: str, last: str, gap_micros: int, out: str
) -> DataFrame:
    """Add ``out`` to per-(key, bucket) summaries: the start of the session
    the bucket's rows belong to.

    Buckets must be no wider than the gap, so two rows of one bucket are never
    more than the gap apart and a session can only start at a bucket's first
    row: when it comes more than the gap after the previous bucket's last
    row. The window runs over one summary row per non-empty bucket of a key,
    a number bounded by the key's time span, not by its row count."""
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(bucket)
    prev_last = F.lag(last).over(w)
    starts = prev_last.isNull() | ((epoch_micros(first) - epoch_micros(prev_last)) > F.lit(gap_micros))
    return buckets.withColumn("_start", F.when(starts, F.col(first))).withColumn(
        out, F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_start")


def gap_bucket(ts: str, gap_micros: int) -> Column:
    """Time bucket as wide as the gap."""
    return F.floor(epoch_micros(ts) / F.lit(gap_micros))


def sessionize(rows: DataFrame, key: str | Sequence[str], ts: str, gap_micros: int, out: str = "session_start") -> DataFrame:
    """Add ``out``: the start of the session each row belongs to.

    Rows of a key sorted by ``ts`` form sessions; a row starts a new session
    when it comes more than ``gap_micros`` after the previous row of the key.
    Rows at equal times share a session. ``ts`` must not be NULL. Rows are
    summarised per (key, gap-wide bucket), the summaries are labelled, and
    the label is joined back on (key, bucket)."""
    keys = _keys(key)
    rows = rows.withColumn("_b", gap_bucket(ts, gap_micros))
    summary = rows.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    labelled = label_bucket_sessions(summary, keys, "_b", "_first", "_last", gap_micros, out).select(*keys, "_b", out)
    return rows.join(labelled, [*keys, "_b"]).drop("_b")


def bucketed_running_sum(
    events: DataFrame, key: str | Sequence[str], order_col: str, bucket_col: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the key with ``order_col``
    at or before this row's (ties included).

    ``bucket_col`` must be monotone in ``order_col`` within a key (for
    example the minute of a timestamp). Rows are summed inside
    ``(key, bucket)`` windows; each bucket's offset comes from a running sum
    over one total row per bucket.
    """
    keys = _keys(key)
    part = [*keys, bucket_col]
    local = events.withColumn(out, F.sum(value).over(Window.partitionBy(*part).orderBy(order_col)))
    offsets = (
        events.groupBy(*part)
        .agg(F.sum(value).alias("_bucket_total"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_bucket_total").over(
                    Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_bucket_total")
    )
    return local.join(offsets, part, "left").withColumn(out, F.col(out) + F.col("_offset")).drop("_offset")


def lag_in_buckets(rows: DataFrame, key: str | Sequence[str], order_col: str, bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: ``struct(v)`` holding ``value`` of the previous row of the
    key in ``order_col`` order, or NULL for the key's first row. The struct
    tells "previous value is NULL" apart from "no previous row".

    ``bucket`` must be monotone in ``order_col`` (for example a range of
    ``order_col`` itself); ``order_col`` must be unique within a key.
    """
    keys = _keys(key)
    rows = rows.withColumn("_b", bucket)
    part = [*keys, "_b"]
    boxed = F.struct(F.col(value).alias("v"))
    rows = rows.withColumn(out, F.lag(boxed).over(Window.partitionBy(*part).orderBy(order_col)))
    last = (
        rows.groupBy(*part)
        .agg(F.max_by(boxed, F.col(order_col)).alias("_last"))
        .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
        .drop("_last")
    )
    return rows.join(last, part, "left").withColumn(out, F.coalesce(out, "_prev_last")).drop("_b", "_prev_last")
