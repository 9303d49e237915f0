"""Per-post jobs: collapsing deliveries, validation and display columns.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Per-post
columns are computed over the distinct posts: one shuffle by post id (with
partial aggregation), then pure projections.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.functions import profile as P
from matchmood.functions.text import clean_letters, sentence_tokens
from matchmood.operators import posts as posts_ops
from matchmood.operators.bayes import NUM_BUCKETS
from matchmood.operators.scoring import stop_word_split, with_polarity
from matchmood.plans.context import JobContext
from matchmood.session import scratch_path


def dedupe_post_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: the first delivery, plus how many copies arrived."""
    return posts_ops.first_deliveries(JobContext(spark, tables_dir).posts)


def latest_author_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known profile of every author, with first/last activity and post count."""
    return posts_ops.latest_author_profiles(JobContext(spark, tables_dir).posts)


def write_validated_posts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Split delivered rows into ``clean`` (no reason, unchanged) and ``quarantine``
    (one row per row and reason) tables under ``out_dir``; returns the quarantine table."""
    checked = posts_ops.validation_reasons(JobContext(spark, tables_dir).posts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")
        (checked.select("id", "received_at", F.explode("reasons").alias("reason"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def quarantine_invalid_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows unusable for scoring, one row per (row, reason), written beside the clean rows."""
    return write_validated_posts(spark, tables_dir, scratch_path(spark, "validated-posts"))


def _per_post(spark, tables_dir, columns, **exprs) -> DataFrame:
    ctx = JobContext(spark, tables_dir)
    posts = ctx.distinct_posts(columns)
    return posts.select("id", *[e.alias(n) for n, e in exprs.items()])


def retweet_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Yes' when the text starts with 'RT' (so 'RTX' counts), as originally written."""
    return _per_post(spark, tables_dir, ["text"], is_retweeted=P.retweet_flag(F.col("text")))


def retweet_flag_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Yes' only when the text starts with 'RT @'."""
    return _per_post(spark, tables_dir, ["text"], is_retweeted=P.retweet_flag(F.col("text"), corrected=True))


def client_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client category by ordered, case-sensitive substring tests."""
    return _per_post(spark, tables_dir, ["source"], client=P.client_category(F.col("source")))


def client_category_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client category accepting ASCII and Greek-omicron iOS, returned as ASCII."""
    return _per_post(spark, tables_dir, ["source"], client=P.client_category(F.col("source"), corrected=True))


def profile_language_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile language name by exact code lookup, default 'Others'."""
    return _per_post(spark, tables_dir, ["user"], user_lang=P.language_name(F.col("user.lang")))


def language_name_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile language name from the primary subtag, case-insensitive."""
    return _per_post(spark, tables_dir, ["user"], user_lang=P.language_name(F.col("user.lang"), corrected=True))


def follower_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers / friends in 32-bit float, keeping infinities and NaN."""
    return _per_post(spark, tables_dir, ["user"],
                     followers=F.col("user.followers_count"), friends=F.col("user.friends_count"),
                     ratio=P.follower_ratio(F.col("user.followers_count"), F.col("user.friends_count")))


def follower_ratio_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers / friends in 32-bit float; null when friends is zero."""
    return _per_post(spark, tables_dir, ["user"],
                     ratio=P.follower_ratio(F.col("user.followers_count"), F.col("user.friends_count"),
                                            corrected=True))


def created_at_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time as ISO 8601 text with milliseconds and numeric offset."""
    return _per_post(spark, tables_dir, ["created_at"], created_at_text=P.created_at_text(F.col("created_at")))


def profile_text_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author location and time zone with null shown as 'N.A.'."""
    return _per_post(spark, tables_dir, ["user"],
                     user_location=P.text_default(F.col("user.location")),
                     user_time_zone=P.text_default(F.col("user.time_zone")))


def clean_text_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text reduced to ASCII letters and whitespace."""
    return _per_post(spark, tables_dir, ["text"], cleaned=clean_letters(F.col("text")))


def char_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, bucket, tf): UTF-16 code units of the raw text counted per bucket.

    Each text is counted on its own, so nothing but the posts is shuffled or held.
    """
    return posts_ops.unit_counts(JobContext(spark, tables_dir).distinct_posts(["text"]), NUM_BUCKETS)


def _sentence_rows(spark, tables_dir, split_first: bool) -> DataFrame:
    posts = JobContext(spark, tables_dir).distinct_posts(["text"])
    return (posts.select("id", F.posexplode(sentence_tokens(F.col("text"), split_first)).alias("pos", "toks"))
            .select("id", (F.col("pos") + 1).cast("int").alias("sentence_no"),
                    F.array_join("toks", " ").alias("sentence"), F.size("toks").cast("int").alias("n_tokens")))


def sentence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of the cleaned text (cleaning removes sentence breaks)."""
    return _sentence_rows(spark, tables_dir, split_first=False)


def sentence_table_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence, breaking the raw text at '.', '!' and '?' before cleaning."""
    return _sentence_rows(spark, tables_dir, split_first=True)


def stop_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tokens without the listed stop words (case-sensitive)."""
    ctx = JobContext(spark, tables_dir)
    kept, removed = stop_word_split(F.col("text"), ctx.refs.lexicon)
    return ctx.distinct_posts(["text"]).select(
        "id", F.array_join(kept, " ").alias("kept"), removed.cast("int").alias("n_removed"))


def one_hot_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one of pos / neg / neutral per post, by lexicon hits after stop words."""
    ctx = JobContext(spark, tables_dir)
    return with_polarity(ctx.distinct_posts(["text"]), ctx.refs.lexicon).select("id", "pos", "neg", "neutral")
