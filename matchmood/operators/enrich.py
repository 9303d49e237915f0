"""Enrichment: one 18-field index record per (post, match).

The whole record is a projection over a post row: keyword matching, both
scorers, alias counting and the display columns are column expressions, so
enrichment adds no shuffle to the plan.  Labels are computed once per post,
before the row is repeated for each match it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.functions.labels import support_rule
from matchmood.functions.profile import (
    client_category, created_at_text, follower_ratio, language_name, retweet_flag, text_default,
)
from matchmood.functions.text import match_tokens, space_tokens
from matchmood.operators.bayes import NaiveBayesModel
from matchmood.operators.keywords import MATCH_IDS, explode_match_ids, with_match_ids
from matchmood.operators.scoring import with_labels
from matchmood.operators.support import alias_count, alias_count_corrected
from matchmood.schemas import RECORD_COLUMNS
from matchmood.sources.reference import References

ENRICH_INPUT = ["created_at", "text", "source", "user"]


def with_mentions(df: DataFrame, refs: References, corrected: bool = False) -> DataFrame:
    """Add team1_count, team2_count and margin for each (post, match) row."""
    count = alias_count_corrected if corrected else alias_count
    tokens = match_tokens(F.col("text")) if corrected else space_tokens(F.col("text"))
    out = df.withColumn("__tokens", tokens)
    return (out.withColumn("team1_count", count(F.col("__tokens"), F.col("team1"), refs.aliases))
            .withColumn("team2_count", count(F.col("__tokens"), F.col("team2"), refs.aliases))
            .withColumn("margin", F.col("team1_count") - F.col("team2_count"))
            .drop("__tokens"))


def with_support(df: DataFrame, corrected: bool = False) -> DataFrame:
    return df.withColumn("supports", support_rule(F.col("label"), F.col("margin"),
                                                  F.col("team1"), F.col("team2"), corrected))


def enrich_records(posts: DataFrame, refs: References, model: NaiveBayesModel,
                   keep_internal: bool = False) -> DataFrame:
    """Index records of keyword-matching posts, one per (post, match).

    ``posts`` holds one row per post id with created_at, text, source and
    user, and optionally ``match_ids`` (from ``keywords.matched_posts``);
    without it the keyword filter runs here.  On a stream the rows may be raw
    deliveries: every step is a per-row expression.  Posts are scored once,
    after the keyword filter and before they are repeated per match.  With
    ``keep_internal`` the match_id, teams and created_at columns are kept.
    """
    if MATCH_IDS not in posts.columns:
        posts = with_match_ids(posts, refs.matches).where(F.size(MATCH_IDS) > 0)
    labelled = with_labels(posts, refs.lexicon, model)
    rows = with_support(with_mentions(explode_match_ids(labelled, refs.matches), refs))

    def u(name):
        return F.col(f"user.{name}")

    record = [
        F.col("id").alias("TweetID"),
        created_at_text(F.col("created_at")).alias("StatusCreatedAt"),
        F.col("text").alias("Tweet"),
        client_category(F.col("source")).alias("Source"),
        u("id").alias("UserID"),
        u("screen_name").alias("UserScreenName"),
        u("name").alias("UserName"),
        u("friends_count").alias("UserFriendsCount"),
        u("favourites_count").alias("UserFavouritesCount"),
        u("followers_count").alias("UserFollowersCount"),
        follower_ratio(u("followers_count"), u("friends_count")).alias("UserFollowersRatio"),
        u("statuses_count").alias("UserTweetCount"),
        language_name(u("lang")).alias("UserLang"),
        text_default(u("location")).alias("UserLocation"),
        text_default(u("time_zone")).alias("UserTimeZone"),
        retweet_flag(F.col("text")).alias("isRetweeted"),
        F.col("label").alias("SentimentAnalyzed"),
        F.col("supports").alias("UserSupports"),
        F.col("match"),
    ]
    internal = [F.col("match_id"), F.col("team1"), F.col("team2"), F.col("created_at")] if keep_internal else []
    out = rows.select(*record, *internal)
    assert out.columns[:len(RECORD_COLUMNS)] == RECORD_COLUMNS
    return out
