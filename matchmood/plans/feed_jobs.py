"""Jobs over the JSON post feed: ingest, upsert into the current table, index."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.operators import upsert as upsert_ops
from matchmood.plans.context import JobContext
from matchmood.session import scratch_path
from matchmood.sources import feed as feed_source


def classified_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_source.classify(JobContext(spark, tables_dir).table("post_feed"))


def ingest_post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed posts, one row per id (latest received_at, then highest record_id),
    written with the quarantined records and delete notices beside them."""
    return write_ingested_feed(spark, tables_dir, scratch_path(spark, "ingested-feed"))


def write_ingested_feed(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write valid posts, quarantined records and delete notices under ``out_path``.

    The parsed records feed all three writes, so they are kept in memory
    (spilling to disk) until the last one is done."""
    classified = classified_feed(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed_source.collapse_posts(feed_source.valid_records(classified)).write.mode("overwrite") \
            .parquet(f"{out_path}/posts")
        feed_source.quarantined(classified).write.mode("overwrite").parquet(f"{out_path}/quarantine")
        feed_source.delete_notices(classified).write.mode("overwrite").parquet(f"{out_path}/deletes")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_path}/posts")


def upsert_into(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge landed posts and valid feed records into the current table at ``table_path``."""
    ctx = JobContext(spark, tables_dir)
    classified = classified_feed(spark, tables_dir)
    rows = upsert_ops.candidates(ctx.posts, feed_source.valid_records(classified))
    upsert_ops.upsert(spark, table_path, rows, feed_source.delete_notices(classified))
    return upsert_ops.read_current(spark, table_path)


def upsert_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts keyed by id, latest delivery winning, delete notices applied."""
    return upsert_into(spark, tables_dir, scratch_path(spark, "current-posts"))


def reconcile_feed_and_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which posts the collector and the feed both caught, which only one of them, and the fields in which they differ.

    Both sides are compared by the latest copy of each post; the feed gives
    creation times in whole seconds, so fractions don't count.
    """
    ctx, fields = JobContext(spark, tables_dir), ["created_at", "text", "source", "lang", "user"]
    classified = classified_feed(spark, tables_dir)
    side = lambda df, name: df.select(F.col("id").alias(f"{name}_id"), F.struct(
        F.date_trunc("second", "created_at").alias("created_at"), "text", "source", "lang", F.col("user.id").alias("user.id")).alias(name))
    posts, feed = side(ctx.distinct_posts(fields), "landed"), side(feed_source.collapse_posts(feed_source.valid_records(classified)), "fed")
    both = posts.join(feed, F.col("landed_id") == F.col("fed_id"), "full").withColumn("id", F.coalesce("landed_id", "fed_id"))
    value = lambda name, field: F.col(name).getField(field)
    differing = [F.when(~value("landed", f).eqNullSafe(value("fed", f)), F.lit(f)) for f in ("created_at", "text", "source", "lang", "user.id")]
    status = F.when(F.col("fed_id").isNull(), "posts_only").when(F.col("landed_id").isNull(), "feed_only").otherwise("both")
    deleted = feed_source.delete_notices(classified).select("id").distinct().withColumn("deleted", F.lit(True))
    return both.join(deleted, "id", "left").select(
        "id", status.alias("status"), F.when(status == "both", F.array_compact(F.array(*differing))).alias("differing"), F.coalesce("deleted", F.lit(False)).alias("deleted"))
