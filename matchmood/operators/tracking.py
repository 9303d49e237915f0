"""What else to track for a match: words that set its caught posts apart and also occur in posts it misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.functions.text import match_tokens
from matchmood.operators.keywords import matched_match_ids
from matchmood.operators.rankings import top_k_per_group
from matchmood.sources.reference import Match


def suggest_keywords(posts: DataFrame, matches: tuple[Match, ...], top: int = 10) -> DataFrame:
    """Per match, the ``top`` tokens that authors of caught posts use more surely than authors of missed ones.

    ``posts`` has one row per id.  Authors are counted, not posts, so nobody raises a token by repeating it.  Counting
    goes through one row per author and token, so a busy author or a frequent token is spread over many tasks.
    """
    running = F.filter(F.array(*[F.struct(F.lit(m.match_id).cast("bigint").alias("match_id"), F.lit(m.starts_at).alias("starts_at"), F.lit(m.ends_at).alias("ends_at"))
                                 for m in matches]),
                       lambda m: (F.col("created_at") >= m["starts_at"]) & (F.col("created_at") < m["ends_at"]))
    if not matches:
        running = F.array().cast("array<struct<match_id:bigint>>")
    known = posts.where("user.id IS NOT NULL").select(
        F.col("user.id").alias("author"), F.array_distinct(match_tokens(F.col("text"))).alias("tokens"),
        matched_match_ids(match_tokens(F.col("text")), F.col("created_at"), matches).alias("hits"), F.explode(running).alias("m"))
    seen = known.select(F.col("m.match_id").alias("match_id"), F.array_contains("hits", F.col("m.match_id")).alias("caught"), "author", "tokens")
    # The null token stands for the post itself, so one pass counts the authors of tokens and of all posts.
    uses = seen.select("match_id", "caught", "author", F.explode(F.concat(F.array(F.lit(None).cast("string")), "tokens")).alias("token"))
    authors = uses.groupBy("match_id", "token", "author", "caught").agg(F.count("*").alias("posts"))
    is_caught = F.col("caught").cast("long")
    counts = authors.groupBy("match_id", "token").agg(F.sum(is_caught).alias("a"), F.sum(1 - is_caught).alias("b"),
                                                      F.sum((1 - is_caught) * F.col("posts")).alias("new_posts"))
    everyone = counts.where("token IS NULL").select("match_id", F.col("a").alias("all_a"), F.col("b").alias("all_b"))
    a, b = F.col("a"), F.col("b")
    surely = F.log(((a + 1) / (F.col("all_a") + 2)) / ((b + 1) / (F.col("all_b") + 2))) / F.sqrt(1 / (a + 1) + 1 / (b + 1))
    scored = counts.where("token IS NOT NULL AND a > 0 AND b > 0").join(everyone, "match_id").withColumn("score", surely)
    ranked = top_k_per_group(scored, ["match_id"], [F.desc("score"), F.asc("token")], top, ["token"])
    return ranked.select("match_id", "rank", "token", F.col("a").alias("authors"), "new_posts", "score")
