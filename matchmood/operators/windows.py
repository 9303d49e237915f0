"""Event-time windows over posts and deliveries.

Windows are epoch-aligned on ``created_at``.  Every report here is a hash
aggregate keyed by the window (and match), so partial aggregation collapses
each task's rows before the shuffle, and the shuffle carries one row per
window per task however many posts a window holds.  The same functions serve
Structured Streaming when the input carries a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TUMBLING = "10 seconds"
SLIDE = "5 seconds"


def lag_seconds(received_at: Column, created_at: Column) -> Column:
    """Arrival lag in seconds (double, negative under clock skew)."""
    return (F.unix_micros(received_at) - F.unix_micros(created_at)) / F.lit(1_000_000.0)


def polarity_totals(flagged: DataFrame, length: str = TUMBLING, slide: str | None = None,
                    time_col: str = "created_at") -> DataFrame:
    """Sums of one-hot ``pos``, ``neg``, ``neutral`` per window, plus the post count."""
    win = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    return (flagged.groupBy(win.alias("w"))
            .agg(F.sum("pos").alias("positive"), F.sum("neg").alias("negative"),
                 F.sum("neutral").alias("neutral"), F.count(F.lit(1)).alias("posts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[F.col(c).cast("bigint").alias(c) for c in ["positive", "negative", "neutral", "posts"]]))


def report_line(positive: Column, negative: Column, neutral: Column) -> Column:
    """Window total line as the original console report printed it."""
    return F.format_string("Positive: %d Negative:%d Neutral:%d", positive, negative, neutral)


def post_line(kept: Column, pos: Column, neg: Column, neutral: Column) -> Column:
    """Per-post line: kept tokens and the three flags, tab separated."""
    return F.concat(F.lit("Tweet:"), kept, F.lit(" \t Pos:"), pos.cast("string"), F.lit("\t Neg:"),
                    neg.cast("string"), F.lit("\t Neutral:"), neutral.cast("string"))


def late_arrivals(deliveries: DataFrame, allowed_lateness_s: float = 60.0,
                  length: str = TUMBLING) -> DataFrame:
    """Per event window: deliveries, deliveries later than the watermark delay, largest lag."""
    lag = lag_seconds(F.col("received_at"), F.col("created_at"))
    return (deliveries.select(F.window("created_at", length).start.alias("window_start"), lag.alias("lag"))
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(F.col("lag") > allowed_lateness_s, 1)).alias("late"),
                 F.max("lag").alias("max_lag_s")))
