"""Sort posts into themes found in their words.

Posts are first grouped by their hashed words.  Then each theme becomes a word distribution, every post moves to the theme
that makes its words likeliest, and this repeats until hardly any post moves.  Themes that become too small give their
posts to the others.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.functions.text import match_tokens
from matchmood.operators.rankings import top_k_per_group
from matchmood.session import scratch_path

#: Themes to begin with, and the fewest that may remain.
THEMES, FEWEST = 8, 3
#: Smallest share of the posts that a theme may hold; share of the posts that may still move at the end.
SMALLEST, MOVING = 0.015, 0.01
HASHED_WORDS = 1024
MOST_STEPS = 60


def find_themes(spark: SparkSession, posts: DataFrame, typical: int = 10) -> tuple[DataFrame, DataFrame]:
    """(id, theme) of every post with words, and the themes (theme, posts, words: the most typical ones).

    ``posts`` has one row per id.  Links aren't words.
    """
    root = scratch_path(spark, "themes")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    words = written(posts.select("id", F.filter(match_tokens(F.col("text")), lambda t: ~t.contains("://")).alias("words")).where(F.size("words") > 0), "words")
    total = words.count()
    uses = word_uses(words).persist()
    themes = written(first_groups(words) if total else words.select("id", F.lit(0).alias("theme")), "themes-0")
    active = sorted(r[0] for r in themes.select("theme").distinct().collect())
    for step in range(1, MOST_STEPS + 1):
        counts = written(uses.join(themes, "id").groupBy("word").agg(*[F.sum(F.when(F.col("theme") == t, F.col("uses")).otherwise(0)).alias(f"in_{t}") for t in active]), f"counts-{step}")
        sums = counts.agg(F.count("*").alias("distinct"), *[F.sum(f"in_{t}").alias(f"in_{t}") for t in active]).first()
        sizes = dict(themes.groupBy("theme").count().collect())
        likely = [F.sum(F.col("uses") * F.log((F.col(f"in_{t}") + 1) / (sums[f"in_{t}"] + sums["distinct"]))).alias(f"score_{t}") for t in active if sizes.get(t)]
        if len(likely) < 2:
            break
        scored = uses.join(counts, "word").groupBy("id").agg(*likely).persist()
        active = [t for t in active if sizes.get(t)]
        while True:
            best = F.array_max(F.array(*[F.struct((F.col(f"score_{t}") + F.log(F.lit(sizes[t] / total))).alias("score"), F.lit(t).alias("theme")) for t in active]))
            moved = scored.select("id", best["theme"].alias("theme"))
            shares = {t: 0 for t in active} | dict(moved.groupBy("theme").count().collect())
            smallest = min(active, key=shares.__getitem__)
            if shares[smallest] >= SMALLEST * total or len(active) <= FEWEST:
                break
            active.remove(smallest)
        moved = written(moved, f"themes-{step}")
        scored.unpersist()
        changed = moved.withColumnRenamed("theme", "new").join(themes, "id").where("new != theme").count()
        if changed <= MOVING * total:
            break  # the themes before this step are those that the counts were made from
        themes = moved
    described = written(describe(themes, uses, typical), "described")
    uses.unpersist()
    return themes, described


def word_uses(words: DataFrame) -> DataFrame:
    """How often each post uses each of its words.

    A post's words stay in one partition.  So if this is kept, a step moves the posts' themes and the words' counts, not the
    words of all posts.
    """
    by_post = words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    return by_post.select("id", F.explode("words").alias("word")).groupBy("id", "word").agg(F.count("*").alias("uses"))


def first_groups(words: DataFrame) -> DataFrame:
    """Groups of posts with similar words, rare words counting more."""
    hashed = HashingTF(numFeatures=HASHED_WORDS, inputCol="words", outputCol="counts").transform(words)
    weighted = IDF(inputCol="counts", outputCol="weights").fit(hashed).transform(hashed)
    unit = Normalizer(inputCol="weights", outputCol="features").transform(weighted).select("id", "features")
    return KMeans(k=THEMES, seed=1, maxIter=10, predictionCol="theme").fit(unit).transform(unit).select("id", "theme")


def describe(themes: DataFrame, uses: DataFrame, typical: int) -> DataFrame:
    """Size of each theme and the words that it uses more than all posts do."""
    counts = uses.join(themes, "id").groupBy("theme", "word").agg(F.sum("uses").alias("n"))
    in_theme = counts.groupBy("theme").agg(F.sum("n").alias("in_theme"))
    overall = counts.groupBy("word").agg(F.sum("n").alias("everywhere"))
    total = F.lit(uses.agg(F.sum("uses")).first()[0])
    lift = F.col("n") * F.log(F.col("n") * total / (F.col("in_theme") * F.col("everywhere")))
    top = top_k_per_group(counts.join(in_theme, "theme").join(overall, "word").withColumn("lift", lift), ["theme"], [F.desc("lift"), F.asc("word")], typical, ["word"])
    ranked = top.groupBy("theme").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]).alias("words"))
    return themes.groupBy("theme").agg(F.count("*").alias("posts")).join(ranked, "theme")
