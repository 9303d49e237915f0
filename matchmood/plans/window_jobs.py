"""Time-window reports, author sessions and approximate statistics.

Window reports aggregate by window key with partial aggregation.  Quantiles
and distinct counts use mergeable sketches (``percentile_approx``,
``hll_sketch_agg``), whose per-task state is bounded whatever the
group size, so a hot match or label never needs one task to hold its rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.functions.text import hashtags, match_tokens
from matchmood.operators.scoring import stop_word_split, with_polarity
from matchmood.operators.sequences import activity_sessions
from matchmood.operators.windows import (
    SLIDE, TUMBLING, lag_seconds, late_arrivals, polarity_totals, post_line, report_line,
)
from matchmood.plans.context import JobContext
from matchmood.session import scratch_path

SESSION_GAP_SECONDS = 600
# Relative rank error of percentile sketches: 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): about 1.6% standard error once the
# sketch leaves its exact list/set modes, which cover small groups.
HLL_LG_K = 12
HEAVY_HITTER_SHARE = 20  # a heavy hashtag is used in more than 1/20 of all uses
HEAVY_HITTER_LIMIT = 20
HEAVY_HITTER_TAGS = 5_000  # tags that the sketch keeps count of


def _flagged_posts(ctx: JobContext) -> DataFrame:
    return with_polarity(ctx.distinct_posts(["created_at", "text"]), ctx.refs.lexicon)


def _totals_with_line(flagged: DataFrame) -> DataFrame:
    totals = polarity_totals(flagged, TUMBLING)
    return totals.select("window_start", "window_end", "positive", "negative", "neutral",
                         report_line(F.col("positive"), F.col("negative"), F.col("neutral")).alias("line"))


def _flagged_with_kept(ctx: JobContext) -> DataFrame:
    kept, _ = stop_word_split(F.col("text"), ctx.refs.lexicon)
    return _flagged_posts(ctx).withColumn("kept", F.array_join(kept, " "))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second tumbling totals of one-hot polarity over all posts, with the report line."""
    return _totals_with_line(_flagged_posts(JobContext(spark, tables_dir)))


def window_report_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-post report lines: kept tokens after stop words and the three flags."""
    return _post_lines(_flagged_with_kept(JobContext(spark, tables_dir)))


def _post_lines(flagged: DataFrame) -> DataFrame:
    return flagged.select("id", "created_at", post_line(F.col("kept"), F.col("pos"), F.col("neg"),
                                                        F.col("neutral")).alias("value"))


def write_window_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the report under ``out_dir``: per-post lines (``posts``, text), the window
    table (``windows``, Parquet) and the window lines in time order (``report``, text).
    Returns the window table read back.  The flagged posts feed both writes, so
    they are kept in memory (spilling to disk) between the two."""
    flagged = _flagged_with_kept(JobContext(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _post_lines(flagged).select("value").write.mode("overwrite").text(f"{out_dir}/posts")
        _totals_with_line(flagged).write.mode("overwrite").parquet(f"{out_dir}/windows")
    finally:
        flagged.unpersist()
    windows = spark.read.parquet(f"{out_dir}/windows")
    (windows.orderBy("window_start").select(F.col("line").alias("value"))
     .write.mode("overwrite").text(f"{out_dir}/report"))
    return windows


def window_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window report over all posts, written as text and table; returns the windows."""
    return write_window_report(spark, tables_dir, scratch_path(spark, "window-report"))


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity totals in 10-second windows sliding every 5 seconds."""
    return polarity_totals(_flagged_posts(JobContext(spark, tables_dir)), TUMBLING, SLIDE)


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second event window: deliveries, those later than one minute, largest lag."""
    return late_arrivals(JobContext(spark, tables_dir).posts, 60.0, TUMBLING)


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions of every author, split at ten minutes of silence."""
    posts = JobContext(spark, tables_dir).distinct_posts(["created_at", "user"])
    instants = (posts.groupBy(F.col("user.id").alias("user_id"), "created_at")
                .agg(F.count(F.lit(1)).alias("n")))
    sessions = activity_sessions(instants, "user_id", "created_at", SESSION_GAP_SECONDS, "n")
    return sessions.select("user_id", "session_start", "session_end", F.col("events").alias("posts"))


def approx_distinct_authors_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per match and minute.

    DataSketches HLL sketches are mergeable, so partial sketches are built
    before the shuffle; small groups stay in the sketch's exact modes.
    """
    matched = JobContext(spark, tables_dir).matched(["user"])
    sketch = F.hll_sketch_agg(F.col("user.id"), HLL_LG_K)
    return (matched.groupBy("match_id", F.date_trunc("minute", "created_at").alias("minute"))
            .agg(F.hll_sketch_estimate(sketch).alias("authors_estimate")))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival lag of each match's deliveries."""
    ctx = JobContext(spark, tables_dir)
    matched = ctx.matched().select("id", "match_id")
    deliveries = ctx.posts.select("id", lag_seconds(F.col("received_at"), F.col("created_at")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (deliveries.join(matched, "id").groupBy("match_id").agg(q.alias("q"))
            .select("match_id", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_follower_quantiles_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile follower count of the authors behind each label."""
    records = JobContext(spark, tables_dir).records().where(F.col("UserFollowersCount").isNotNull())
    q = F.percentile_approx("UserFollowersCount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (records.groupBy("SentimentAnalyzed").agg(q.alias("q"), F.count(F.lit(1)).alias("rows"))
            .select("SentimentAnalyzed", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), "rows"))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter hashtags of the whole stream: tags used in more than 1/20 of all uses, with estimated counts.

    Each task keeps a sketch of at most HEAVY_HITTER_TAGS tags, and sketches
    merge into one of that size, so memory doesn't grow with the number of tags.
    An estimate is off by less than 1/1000 of all uses; tags within 1/200 below
    the bound are listed too, so that none above it is missed.
    """
    posts = JobContext(spark, tables_dir).distinct_posts(["text"])
    tags = posts.select(F.explode(hashtags(match_tokens(F.col("text")))).alias("tag"))
    sketch = F.expr(f"approx_top_k(tag, {HEAVY_HITTER_LIMIT}, {HEAVY_HITTER_TAGS})")
    found = tags.agg(sketch.alias("top"), F.count("tag").alias("uses")).select(F.explode("top").alias("t"), "uses")
    return found.where(F.col("t.count") > F.col("uses") * (1 / HEAVY_HITTER_SHARE - 1 / 200)).select("t.item", "t.count").toDF("tag", "estimate")
