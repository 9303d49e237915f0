"""Ordered scans per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  One relay account posts a large share of the stream and one archive
file may hold a large share of the lines, so the scans here split each key
into fixed blocks of its ordering column.  Rows are ordered only inside a
``(key, block)`` slice; what a slice needs from earlier slices (the last
marker before it) is a per-block summary, one row per block, carried forward
with a window over those few summary rows.  Results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys match each other."""
    renamed = right.withColumnsRenamed({key: f"__right_{key}" for key in keys})
    same = [left[key].eqNullSafe(renamed[f"__right_{key}"]) for key in keys]
    return left.join(renamed, same, "left").drop(*[f"__right_{key}" for key in keys])


def last_marker(df: DataFrame, keys: list[str], order_col: str, block_col: str,
                marker_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``marker_col`` over rows of the same key
    whose ``order_col`` is at or before the row's (markers must grow with the
    order, e.g. the order value itself on marker rows and null elsewhere).

    ``block_col`` must be a non-decreasing function of ``order_col``.
    """
    in_block = Window.partitionBy(*keys, block_col).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = df.withColumn("__running", F.max(marker_col).over(in_block))
    per_block = df.groupBy(*keys, block_col).agg(F.max(marker_col).alias("__block_max"))
    earlier = Window.partitionBy(*keys).orderBy(block_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, block_col, F.max("__block_max").over(earlier).alias("__carry"))
    return (_join_null_safe(running, carried, [*keys, block_col])
            .withColumn(out_col, F.coalesce(F.col("__running"), F.col("__carry")))
            .drop("__running", "__carry"))


def activity_sessions(events: DataFrame, key: str, time_col: str, gap_seconds: int,
                      weight_col: str | None = None) -> DataFrame:
    """Sessions per key that end after ``gap_seconds`` of silence.

    ``events``: rows (key, time[, weight]).  A row starts a session when the
    previous row of its key is ``gap_seconds`` or more before it (or absent).
    Blocks are ``gap_seconds`` wide, so the previous row that matters is in
    the same block or the one before.  Output: key, session_start,
    session_end (last time + gap), events (row count, or sum of weights).
    """
    secs = F.unix_micros(F.col(time_col))
    gap_us = gap_seconds * 1_000_000
    ev = events.withColumn("__block", F.floor(secs / F.lit(gap_us)))
    block_last = (ev.groupBy(key, "__block").agg(F.max(time_col).alias("__prev_block_last"))
                  .withColumn("__block", F.col("__block") + 1))
    ev = _join_null_safe(ev, block_last, [key, "__block"])
    in_block = Window.partitionBy(key, "__block").orderBy(time_col)
    prev = F.coalesce(F.lag(time_col).over(in_block), F.col("__prev_block_last"))
    ev = ev.withColumn("__prev", prev)
    starts = F.col("__prev").isNull() | ((secs - F.unix_micros(F.col("__prev"))) >= F.lit(gap_us))
    ev = ev.withColumn("__start", F.when(starts, F.col(time_col)))
    ev = last_marker(ev, [key], time_col, "__block", "__start", "session_start")
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return (ev.groupBy(key, "session_start")
            .agg((F.max(time_col) + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                 weight.cast("bigint").alias("events")))
