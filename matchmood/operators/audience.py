"""Which accounts steer the conversation: influence that flows along mentions and retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.session import scratch_path

MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
#: Share of an account's influence that flows on to the accounts it endorses.
FLOW = 0.85
#: Passing on stops when a whole job of steps adds no more than this share of all influence.
PRECISION = 1e-10
#: Steps planned as one job before its result is written, which keeps plans and lineage short.
STEPS_PER_JOB = 5


def endorsements(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts (account), and who endorses whom (source, target), each pair once; ``posts`` has one row per id."""
    spoken = posts.where("user.screen_name != ''").select(
        F.lower("user.screen_name").alias("source"),
        F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(MENTION), 1), F.lower).alias("targets"))
    pairs = spoken.select("source", F.explode_outer("targets").alias("target")).distinct()
    accounts = pairs.select(F.explode(F.array("source", "target")).alias("account")).where("account IS NOT NULL").distinct()
    return accounts, pairs.where("source != target")


def influence(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """Influence of every account (all add up to 1) and the number of accounts that endorse it.

    What accounts without endorsements hold is spread over everyone alike, as is the basic share.  Both only scale the
    result, so each account starts with 1, receives along endorsements alone, and all are scaled at the end.  Accounts
    that nobody mentions stay at 1: their part is added up once, and only endorsements between mentioned accounts are
    followed step by step.
    """
    accounts, pairs = endorsements(posts)
    root = scratch_path(spark, "influence")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    pairs = written(pairs, "pairs")
    passed = pairs.join(pairs.groupBy("source").agg((F.lit(FLOW) / F.count("*")).alias("part")), "source")
    mentioned = pairs.select(F.col("target").alias("source")).distinct()
    flows = written(passed.join(mentioned.withColumn("followed", F.lit(True)), "source", "left"), "flows")
    start = written(flows.groupBy("target").agg(F.count("*").alias("mentioned_by"),
                                                (1 + F.sum(F.when(F.col("followed"), 0.0).otherwise(F.col("part")))).alias("start")), "start")
    followed = flows.where("followed").select("source", "target", "part")
    held, job = start.select("target", F.col("start").alias("held")), 0
    total = held.agg(F.sum("held")).first()[0] or 0.0
    while total:
        for _ in range(STEPS_PER_JOB):
            received = followed.join(held.withColumnRenamed("target", "source"), "source").groupBy("target").agg(F.sum(F.col("part") * F.col("held")).alias("more"))
            held = start.join(received, "target", "left").select("target", (F.col("start") + F.coalesce("more", F.lit(0.0))).alias("held"))
        held, before, job = written(held, f"held-{job}"), total, job + 1
        total = held.agg(F.sum("held")).first()[0]
        if total - before <= PRECISION * total:
            break
    all_accounts = written(accounts.join(start.join(held, "target").withColumnRenamed("target", "account"), "account", "left")
                           .select("account", F.coalesce("held", F.lit(1.0)).alias("held"), F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by")), "accounts")
    everything = all_accounts.agg(F.sum("held")).first()[0] or 1.0
    return all_accounts.select("account", (F.col("held") / everything).alias("influence"), "mentioned_by")
