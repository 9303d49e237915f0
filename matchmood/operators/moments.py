"""When something happened during a match: surges of posts, and the words that people use about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmood.operators.keywords import keyword_terms
from matchmood.operators.rankings import top_k_per_group
from matchmood.sources.reference import Match

#: Minutes that tell how many posts are usual; a match's first minutes have no such past.
PAST = 10


def key_moments(posts: DataFrame, matches: tuple[Match, ...], top: int = 3) -> DataFrame:
    """One row per match and run of busy minutes: match_id, started_at, minutes, posts, usual and words.

    ``posts`` has match_id, created_at and tokens (distinct ones), one row per post and match.  A minute is busy if it
    has clearly more posts than the mean of the minutes before it.  Words score by how much likelier they are then than
    during the whole match.  Only counts are put in order: a row per minute of a match.
    """
    about = F.array(*[F.struct(F.lit(m.match_id).cast("bigint").alias("match_id"), F.floor(F.unix_timestamp(F.lit(m.starts_at)) / 60).alias("first_minute"),
                               F.array(*map(F.lit, keyword_terms((m,)))).cast("array<string>").alias("keywords")) for m in matches])
    rules = posts.sparkSession.range(1 if matches else 0).select(F.inline(about)) if matches else \
        posts.sparkSession.createDataFrame([], "match_id bigint, first_minute bigint, keywords array<string>")
    own = posts.select("match_id", F.floor(F.unix_timestamp("created_at") / 60).alias("minute"), "tokens")
    by_minute = own.groupBy("match_id", "minute").agg(F.count("*").alias("posts"))
    past = Window.partitionBy("match_id").orderBy("minute").rangeBetween(-PAST, -1)
    levels = by_minute.withColumn("usual", F.coalesce(F.sum("posts").over(past), F.lit(0)) / PAST).join(rules.select("match_id", "first_minute"), "match_id")
    busy = levels.where((F.col("minute") >= F.col("first_minute") + PAST) & (F.col("posts") > F.col("usual") + 2 * F.sqrt(F.col("usual") + 1)))
    runs = busy.withColumn("run", F.col("minute") - F.row_number().over(Window.partitionBy("match_id").orderBy("minute")))
    moments = runs.groupBy("match_id", "run").agg(F.min("minute").alias("start"), F.count("*").cast("int").alias("minutes"),
                                                  F.sum("posts").alias("posts"), F.min_by("usual", "minute").alias("usual"))

    said = own.select("match_id", "minute", F.explode("tokens").alias("word")).groupBy("match_id", "minute", "word").agg(F.count("*").alias("n"))
    said = said.join(rules.select("match_id", "keywords"), "match_id").where(~F.array_contains("keywords", F.col("word")))
    overall = said.groupBy("match_id", "word").agg(F.sum("n").alias("in_match"))
    total = by_minute.groupBy("match_id").agg(F.sum("posts").alias("all_posts"))
    minutes = runs.select("match_id", "run", "minute").join(moments.select("match_id", "run", "start", "posts"), ["match_id", "run"])
    then = said.join(minutes, ["match_id", "minute"]).groupBy("match_id", "start", "posts", "word").agg(F.sum("n").alias("k"))
    k = F.col("k")
    score = F.round(k * F.log(k * F.col("all_posts") / (F.col("posts") * F.col("in_match"))), 6)
    scored = then.join(overall, ["match_id", "word"]).join(total, "match_id").select("match_id", "start", "word", score.alias("score"))
    first = top_k_per_group(scored, ["match_id", "start"], [F.desc("score"), F.asc("word")], top, ["word"])
    words = first.groupBy("match_id", "start").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]).alias("words"))
    return moments.join(words, ["match_id", "start"], "left").select(
        "match_id", F.timestamp_seconds(F.col("start") * 60).alias("started_at"), "minutes", "posts", "usual",
        F.coalesce("words", F.array().cast("array<string>")).alias("words"))
