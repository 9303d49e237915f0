"""Per-match jobs: keyword matching, support attribution, enrichment and reports.

All reports start from the enriched records, a projection over the distinct
posts.  Aggregations keyed by a match (only a handful of keys, one of which
may hold a large share of rows) are counts and sums with map-side partial
aggregation, so the shuffle carries one row per key per task.  Distinct
counts are planned by Spark as a two-step aggregate keyed by (match, value).
Top-k lists use the salted two-stage ranking of ``operators.rankings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmood.functions.labels import NEGATIVE_LABELS, POSITIVE_LABELS
from matchmood.functions.profile import retweet_flag
from matchmood.functions.text import hashtags, match_tokens
from matchmood.operators.enrich import with_mentions, with_support
from matchmood.operators.keywords import explode_match_ids
from matchmood.operators.rankings import top_k_per_group
from matchmood.operators.scoring import stop_word_split, with_labels, with_polarity
from matchmood.plans.context import JobContext
from matchmood.schemas import RECORD_COLUMNS


def keyword_match_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matching a match's keywords during the match, one row per (post, match)."""
    return JobContext(spark, tables_dir).matched().select("id", "match_id", "created_at")


def _mentions(spark, tables_dir, corrected: bool) -> DataFrame:
    ctx = JobContext(spark, tables_dir)
    return with_mentions(ctx.matched(), ctx.refs, corrected)


def alias_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, case-sensitive alias tokens of each team per matched post."""
    return _mentions(spark, tables_dir, False).select(
        "id", "match_id", *[F.col(c).cast("int").alias(c) for c in ["team1_count", "team2_count", "margin"]])


def alias_counts_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-folded, punctuation-trimmed alias and phrase counts per matched post."""
    return _mentions(spark, tables_dir, True).select(
        "id", "match_id", *[F.col(c).cast("int").alias(c) for c in ["team1_count", "team2_count", "margin"]])


def _supported(spark, tables_dir, corrected: bool) -> DataFrame:
    ctx = JobContext(spark, tables_dir)
    model = ctx.word_model if corrected else ctx.char_model
    labelled = with_labels(ctx.matched_posts(), ctx.refs.lexicon, model, corrected)
    rows = with_support(with_mentions(explode_match_ids(labelled, ctx.refs.matches), ctx.refs, corrected), corrected)
    return rows.select("id", "match_id", "label", F.col("margin").cast("int").alias("margin"), "supports")


def supported_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team each matched post supports, with strongest praise credited to the rival as originally written."""
    return _supported(spark, tables_dir, False)


def supported_team_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team each matched post supports under the corrected labels and counts."""
    return _supported(spark, tables_dir, True)


def enrich_match_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18-field index record of every (post, match), plus the match name."""
    return JobContext(spark, tables_dir).records().select(*RECORD_COLUMNS, "match")


def support_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (match, supported team, sentiment label)."""
    records = JobContext(spark, tables_dir).records()
    return records.groupBy("match", F.col("UserSupports").alias("supports"),
                           F.col("SentimentAnalyzed").alias("sentiment")) \
        .agg(F.count(F.lit(1)).alias("posts"))


def support_timeline_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-by-minute posts backing team1, team2 or neither, per match."""
    r = JobContext(spark, tables_dir).records()
    return (r.groupBy("match", F.date_trunc("minute", "created_at").alias("minute"))
            .agg(F.count(F.when(F.col("UserSupports") == F.col("team1"), 1)).alias("team1_posts"),
                 F.count(F.when(F.col("UserSupports") == F.col("team2"), 1)).alias("team2_posts"),
                 F.count(F.when(F.col("UserSupports") == "Neutral", 1)).alias("neutral_posts"),
                 F.count(F.lit(1)).alias("posts")))


def author_team_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which team each author leans to in each match, by their posts' support."""
    r = JobContext(spark, tables_dir).records()
    per = r.groupBy("match", "UserID").agg(
        F.count(F.when(F.col("UserSupports") == F.col("team1"), 1)).alias("team1_posts"),
        F.count(F.when(F.col("UserSupports") == F.col("team2"), 1)).alias("team2_posts"),
        F.count(F.when(F.col("UserSupports") == "Neutral", 1)).alias("neutral_posts"),
        F.first("team1").alias("team1"), F.first("team2").alias("team2"))
    leaning = (F.when(F.col("team1_posts") > F.col("team2_posts"), F.col("team1"))
               .when(F.col("team1_posts") < F.col("team2_posts"), F.col("team2"))
               .otherwise(F.lit("Neutral")))
    return per.select("match", "UserID", "team1_posts", "team2_posts", "neutral_posts", leaning.alias("leaning"))


def sentiment_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (match, client category, sentiment label)."""
    r = JobContext(spark, tables_dir).records()
    return r.groupBy("match", "Source", "SentimentAnalyzed").agg(F.count(F.lit(1)).alias("posts"))


def sentiment_by_profile_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (match, profile language, sentiment label)."""
    r = JobContext(spark, tables_dir).records()
    return r.groupBy("match", "UserLang", "SentimentAnalyzed").agg(F.count(F.lit(1)).alias("posts"))


def per_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors, retweets, sentiment groups and support per side, per match."""
    r = JobContext(spark, tables_dir).records()
    return r.groupBy("match").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("UserID").alias("authors"),
        F.count(F.when(F.col("isRetweeted") == "Yes", 1)).alias("retweets"),
        F.count(F.when(F.col("SentimentAnalyzed").isin(*POSITIVE_LABELS), 1)).alias("positive"),
        F.count(F.when(F.col("SentimentAnalyzed").isin(*NEGATIVE_LABELS), 1)).alias("negative"),
        F.count(F.when(F.col("SentimentAnalyzed") == "Neutral", 1)).alias("neutral"),
        F.count(F.when(F.col("UserSupports") == F.col("team1"), 1)).alias("team1_support"),
        F.count(F.when(F.col("UserSupports") == F.col("team2"), 1)).alias("team2_support"))


def top_hashtags_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most used hashtags among each match's posts."""
    m = JobContext(spark, tables_dir).matched()
    uses = m.select("match_id", "id", F.explode(hashtags(match_tokens(F.col("text")))).alias("tag"))
    per_post = uses.groupBy("match_id", "tag", "id").agg(F.count(F.lit(1)).alias("n"))
    per_tag = per_post.groupBy("match_id", "tag").agg(F.sum("n").alias("occurrences"),
                                                      F.count(F.lit(1)).alias("posts_with_tag"))
    top = top_k_per_group(per_tag, ["match_id"], [F.desc("occurrences"), F.asc("tag")], 10, ["tag"])
    return top.select("match_id", "rank", "tag", "occurrences", "posts_with_tag")


def top_authors_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten authors with the most followers posting about each match.

    Followers are the largest count over every delivered copy of the author's
    matched posts, so the matched ids are joined back to all deliveries.
    """
    ctx = JobContext(spark, tables_dir)
    matched = ctx.matched().select("id", "match_id")
    copies = ctx.posts.select("id", F.col("user.id").alias("user_id"),
                              F.col("user.followers_count").alias("followers"))
    # user.id is the same in every copy of a post
    per_post = copies.groupBy("id").agg(F.max("user_id").alias("user_id"), F.max("followers").alias("followers"))
    joined = matched.join(per_post, "id")
    per_author = (joined.groupBy("match_id", "user_id")
                  .agg(F.max("followers").alias("followers"), F.count(F.lit(1)).alias("posts"))
                  .where(F.col("followers").isNotNull()))
    top = top_k_per_group(per_author, ["match_id"], [F.desc("followers"), F.asc("user_id")], 10, ["user_id"])
    return top.select("match_id", "rank", "user_id", F.col("followers").cast("int").alias("followers"), "posts")


def top_retweeted_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most retweeted original texts per match ('RT @x: original')."""
    m = JobContext(spark, tables_dir).matched()
    rts = m.where(F.col("text").startswith("RT @") & (F.instr(F.col("text"), ": ") > 0))
    original = F.expr("substring(text, instr(text, ': ') + 2)")
    # matched rows are unique per (post, match), so a count is the distinct post count
    per = (rts.select("match_id", "id", original.alias("original"))
           .groupBy("match_id", "original").agg(F.count(F.lit(1)).alias("retweets")))
    top = top_k_per_group(per, ["match_id"], [F.desc("retweets"), F.asc("original")], 10, ["original"])
    return top.select("match_id", "rank", "original", "retweets")


def lexicon_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and posts of each positive and negative lexicon word per match."""
    ctx = JobContext(spark, tables_dir)
    lex = ctx.refs.lexicon
    kept, _ = stop_word_split(F.col("text"), lex)
    m = ctx.matched()
    toks = m.select("match_id", "id", F.explode(kept).alias("word")).select("match_id", "id", F.lower("word").alias("word"))
    lists = []
    for name, words in (("positive", lex.positive), ("negative", lex.negative)):
        if words:
            lists.append(toks.where(F.col("word").isin(*words)).withColumn("list", F.lit(name)))
    hits = lists[0]
    for extra in lists[1:]:
        hits = hits.unionByName(extra)
    per_post = hits.groupBy("match_id", "list", "word", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("match_id", "list", "word").agg(F.sum("n").alias("uses"),
                                                            F.count(F.lit(1)).alias("posts"))


def busiest_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seconds with the most posts for each match."""
    m = JobContext(spark, tables_dir).matched()
    # matched rows are unique per (post, match), so a count is the distinct post count
    per = m.groupBy("match_id", F.date_trunc("second", "created_at").alias("second")) \
        .agg(F.count(F.lit(1)).alias("posts"))
    top = top_k_per_group(per, ["match_id"], [F.desc("posts"), F.asc("second")], 5, ["second"])
    return top.select("match_id", "rank", "second", "posts")


def retweet_share_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of retweets among each match's posts per 10-second window."""
    m = JobContext(spark, tables_dir).matched()
    per = m.groupBy("match_id", F.window("created_at", "10 seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(retweet_flag(F.col("text")) == "Yes", 1)).alias("retweets"))
    return per.withColumn("share", F.col("retweets") / F.col("posts"))


def window_over_window_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative share per 10-second window and its change from the previous window.

    The lag runs over per-window aggregates (one row per match and window), so
    a match's partition is bounded by the match's duration, not its posts.
    """
    ctx = JobContext(spark, tables_dir)
    flagged = with_polarity(ctx.matched(), ctx.refs.lexicon)
    per = flagged.groupBy("match_id", F.window("created_at", "10 seconds").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("neg").alias("negatives"))
    share = F.col("negatives") / F.col("posts")
    w = Window.partitionBy("match_id").orderBy("window_start")
    out = per.withColumn("negative_share", share.cast("double"))
    out = out.withColumn("previous_share", F.lag("negative_share").over(w))
    return out.select("match_id", "window_start", "posts", "negative_share", "previous_share",
                      (F.col("negative_share") - F.col("previous_share")).alias("change"))

