"""Declared schemas of the post stream and of the enriched index record."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

USER_TYPE = StructType([
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
    StructField("name", StringType()),
    StructField("friends_count", IntegerType()),
    StructField("favourites_count", IntegerType()),
    StructField("followers_count", IntegerType()),
    StructField("statuses_count", IntegerType()),
    StructField("lang", StringType()),
    StructField("location", StringType()),
    StructField("time_zone", StringType()),
])

POST_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("text", StringType()),
    StructField("source", StringType()),
    StructField("lang", StringType()),
    StructField("retweet_count", IntegerType()),
    StructField("user", USER_TYPE),
])

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# The 18 fields of an enriched record, in output order, with their types.
RECORD_FIELDS = [
    ("TweetID", LongType()),
    ("StatusCreatedAt", StringType()),
    ("Tweet", StringType()),
    ("Source", StringType()),
    ("UserID", LongType()),
    ("UserScreenName", StringType()),
    ("UserName", StringType()),
    ("UserFriendsCount", IntegerType()),
    ("UserFavouritesCount", IntegerType()),
    ("UserFollowersCount", IntegerType()),
    ("UserFollowersRatio", FloatType()),
    ("UserTweetCount", IntegerType()),
    ("UserLang", StringType()),
    ("UserLocation", StringType()),
    ("UserTimeZone", StringType()),
    ("isRetweeted", StringType()),
    ("SentimentAnalyzed", StringType()),
    ("UserSupports", StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# Key order of the archived ``Map(...)`` text records, as the older run wrote them.
ARCHIVE_KEYS = [
    "UserTweetCount", "UserFavouritesCount", "UserFriendsCount", "UserSupports",
    "Source", "TweetID", "SentimentAnalyzed", "isRetweeted", "UserLocation",
    "UserID", "UserFollowersRatio", "UserFollowersCount", "Tweet",
    "UserScreenName", "UserTimeZone", "UserLang", "StatusCreatedAt", "UserName",
]

MODEL_SCHEMA = StructType([
    StructField("label", IntegerType()),
    StructField("log_prior", DoubleType()),
    StructField("log_theta", ArrayType(DoubleType())),
])
