"""Post-level collapsing and validation.

A post id may be delivered several times.  Copies share text, source and
created_at; profile counts and received_at may differ.  Collapsing is one
hash aggregate keyed by id with a map-side partial step, so redeliveries are
merged before the shuffle.  Post ids are not skewed (a handful of copies at
most), so the shuffle is even; the hot authors only matter for author keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.schemas import POST_COLUMNS

ALL_FIELDS = [c for c in POST_COLUMNS if c != "id"]


def distinct_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post id, fields from its copy with the latest received_at.

    Copies with equal id and received_at are identical, so ties do not matter.
    Pass ``columns`` to carry only what a job needs (the scan is pruned to it).
    """
    cols = [c for c in (columns or ALL_FIELDS) if c != "id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at"))
    return posts.groupBy("id").agg(latest.alias("p")).select("id", *[F.col(f"p.{c}").alias(c) for c in cols])


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per id: the earliest delivery with all columns, plus ``copies``."""
    first = F.min_by(F.struct(*[F.col(c) for c in ALL_FIELDS]), F.col("received_at"))
    return (posts.groupBy("id").agg(first.alias("p"), F.count(F.lit(1)).alias("copies"))
            .select("id", *[F.col(f"p.{c}").alias(c) for c in ALL_FIELDS], "copies"))


def latest_author_profiles(posts: DataFrame) -> DataFrame:
    """Latest profile of every author with first/last activity and distinct posts.

    The relay account holds a large share of rows; the aggregate is computed
    in two hash steps (per author and post, then per author), both with partial
    aggregation, so no task ever holds an author's rows.
    """
    fields = ["screen_name", "name", "friends_count", "favourites_count", "followers_count",
              "statuses_count", "lang", "location", "time_zone"]
    per_post = posts.groupBy(F.col("user.id").alias("user_id"), "id").agg(
        F.max_by(F.struct(*[F.col(f"user.{f}").alias(f) for f in fields]),
                 F.struct("received_at", "id")).alias("profile"),
        F.max("received_at").alias("received_at"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))
    per_author = per_post.groupBy("user_id").agg(
        F.max_by(F.col("profile"), F.struct("received_at", "id")).alias("profile"),
        F.min("first_at").alias("first_post_at"),
        F.max("last_at").alias("last_post_at"),
        F.count(F.lit(1)).alias("posts"))
    return per_author.select("user_id", *[F.col(f"profile.{f}").alias(f) for f in fields],
                             "first_post_at", "last_post_at", "posts")


def validation_reasons(posts: DataFrame) -> DataFrame:
    """Add ``reasons``: why a delivered row is unusable for scoring (may be empty)."""
    checks = [
        ("null_text", F.col("text").isNull()),
        ("blank_text", F.col("text").isNotNull() & (F.trim(F.col("text"), F.lit(" \t\n\u000b\f\r")) == "")),
        ("missing_user", F.col("user.id").isNull()),
        ("clock_skew", F.col("received_at") < F.col("created_at")),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return posts.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def quarantine_rows(posts: DataFrame) -> DataFrame:
    """One row per (delivered row, reason) that applies."""
    return (validation_reasons(posts)
            .select("id", "received_at", F.explode("reasons").alias("reason")))


def valid_rows(posts: DataFrame) -> DataFrame:
    """Delivered rows with no reason, unchanged."""
    return validation_reasons(posts).where(F.size("reasons") == 0).drop("reasons")


def unit_counts(posts: DataFrame, num_buckets: int) -> DataFrame:
    """(id, bucket, tf): the UTF-16 code units of each text, counted by unit value mod ``num_buckets``.

    ``posts`` has one row per id.  A batch of texts is counted at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode("utf-16-le") for text in batch["text"].to_pylist()]
            units = np.frombuffer(b"".join(texts), "<u2") % num_buckets
            rows = np.repeat(np.arange(len(texts)), [len(text) // 2 for text in texts])
            keys, tf = np.unique(rows * num_buckets + units, return_counts=True)
            row, bucket = np.divmod(keys, num_buckets)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), pa.array(bucket, pa.int32()), pa.array(tf, pa.int32())], ["id", "bucket", "tf"])

    return posts.select("id", "text").mapInArrow(count, "id long, bucket int, tf int")
