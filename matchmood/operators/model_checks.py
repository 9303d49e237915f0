"""Judge and renew sentiment models: cross-validation, drift and learned word lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.functions.text import clean_letters, utf16_buckets, whitespace_tokens
from matchmood.operators.bayes import CORPUS_LABELS, NUM_BUCKETS, char_counts, training_corpus, word_tf
from matchmood.sources.reference import bounded_collect

FOLDS = 5
#: A word belongs to a list from this many standard errors on (95% two-sided).
SIGNIFICANT = 1.96


def fold_terms(corpus_lines: DataFrame) -> DataFrame:
    """(line_id, fold, label, features, bucket, tf) of the training lines, by characters and by words.

    The fold follows from the text, so equal lines share one.  A line without
    terms keeps one row without a bucket.
    """
    lines = training_corpus(corpus_lines).withColumn("fold", (F.crc32(F.col("text").cast("binary")) % FOLDS).cast("int"))
    keys = ["line_id", "fold", "label"]
    chars = lines.select(*keys, F.explode_outer(utf16_buckets(F.col("text"), NUM_BUCKETS)).alias("bucket")).groupBy(*keys, "bucket").agg(F.count("bucket").cast("double").alias("tf"))
    dense = F.transform("word_tf", lambda x, i: F.struct(i.alias("bucket"), x.alias("tf")))
    words = word_tf(lines).select(*keys, F.explode_outer(F.filter(dense, lambda t: t["tf"] > 0)).alias("t")).select(*keys, "t.bucket", F.coalesce("t.tf", F.lit(0.0)).alias("tf"))
    return chars.withColumn("features", F.lit("characters")).unionByName(words.withColumn("features", F.lit("words")))


def fold_weights(terms: DataFrame) -> list[tuple]:
    """(features, fold, bucket, weight of each class) of the models that never saw the fold; bucket -1 has the priors.

    All models come from one count per fold: a training set is all of it without
    one fold.  The counts are bounded by folds, classes and buckets, so they are
    put together on the driver.
    """
    classes = sorted(CORPUS_LABELS.values())
    counts = terms.groupBy("features", "fold", "label", F.coalesce("bucket", F.lit(-1)).alias("bucket")).agg(F.sum("tf").alias("tf"))
    lines = terms.groupBy("features", "fold", "label").agg(F.count_distinct("line_id").cast("double").alias("tf")).withColumn("bucket", F.lit(NUM_BUCKETS))
    held = {(r.features, r.fold, r.label, r.bucket): r.tf for r in bounded_collect(counts.unionByName(lines), 2 * FOLDS * len(classes) * (NUM_BUCKETS + 2), "fold counts")}
    made = []
    for features in sorted({key[0] for key in held}):
        for fold in range(FOLDS):
            rest = [[sum(held.get((features, f, c, b), 0.0) for f in range(FOLDS) if f != fold) for b in range(NUM_BUCKETS + 1)] for c in classes]
            examples = [own.pop() for own in rest]
            made.append((features, fold, -1, [math.log((n + 1) / (sum(examples) + len(classes))) for n in examples]))
            totals = [sum(own) + NUM_BUCKETS for own in rest]
            made += [(features, fold, b, [math.log((own[b] + 1) / total) for own, total in zip(rest, totals)]) for b in range(NUM_BUCKETS)]
    return made


def cross_validate(terms: DataFrame) -> DataFrame:
    """Per features and fold: examples, correct, accuracy, and whether these features win over all folds."""
    classes = sorted(CORPUS_LABELS.values())
    weights = terms.sparkSession.createDataFrame(fold_weights(terms), "features string, fold int, bucket int, weights array<double>")
    priors = terms.select("line_id", "fold", "label", "features").distinct().withColumns({"bucket": F.lit(-1), "tf": F.lit(1.0)})
    rows = terms.where("bucket IS NOT NULL").unionByName(priors).join(weights, ["features", "fold", "bucket"])
    scores = rows.groupBy("features", "fold", "line_id", "label").agg(*[F.sum(F.col("tf") * F.col("weights")[k]).alias(f"score_{k}") for k in range(len(classes))])
    best = F.greatest(*[F.col(f"score_{k}") for k in range(len(classes))])
    predicted = F.coalesce(*[F.when(F.col(f"score_{k}") == best, F.lit(c)) for k, c in enumerate(classes)])
    folds = scores.groupBy("features", "fold").agg(F.count("*").alias("examples"), F.count(F.when(predicted == F.col("label"), 1)).alias("correct"))
    right = folds.groupBy("features").agg(F.sum("correct").alias("right"))
    chosen = right.agg(F.max_by("features", F.struct("right", F.col("features") == "characters")).alias("winner"))
    return folds.join(chosen).select("features", "fold", "examples", "correct", (F.col("correct") / F.col("examples")).alias("accuracy"), (F.col("features") == F.col("winner")).alias("chosen"))


def drift_by_hour(scored: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Per hour of created_at: posts, the share of each nb_class, and how far the texts are from the training corpus.

    The distance is the Jensen-Shannon divergence of two distributions over the
    character buckets, from 0 to ln 2.  Buckets that the hour lacks add their
    share of the corpus times ln 2.
    """
    hour = F.date_trunc("hour", "created_at").alias("hour")
    posts = scored.groupBy(hour).agg(F.count("*").alias("posts"), *[F.avg((F.col("nb_class") == c).cast("double")).alias(f"share_{c}") for c in sorted(CORPUS_LABELS.values())])
    counts = scored.select(hour, F.explode(utf16_buckets(F.col("text"), NUM_BUCKETS)).alias("bucket")).groupBy("hour", "bucket").agg(F.count("*").alias("tf"))
    corpus = char_counts(training_corpus(corpus_lines)).groupBy("bucket").agg(F.sum("tf").alias("trained"))
    shares = corpus.join(corpus.agg(F.sum("trained").alias("all_trained"))).select("bucket", (F.col("trained") / F.col("all_trained")).alias("q"))
    own = counts.join(counts.groupBy("hour").agg(F.sum("tf").alias("units")), "hour").join(shares, "bucket", "left").select(
        "hour", (F.col("tf") / F.col("units")).alias("p"), F.coalesce("q", F.lit(0.0)).alias("q"))
    middle, share = (F.col("p") + F.col("q")) / 2, lambda x: F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / middle)).otherwise(0.0)
    parts = own.groupBy("hour").agg(F.sum(share("p") + share("q")).alias("present"), F.sum("q").alias("covered"))
    trained = shares.agg(F.coalesce(F.sum("q"), F.lit(0.0)).alias("trained"))
    drift = parts.join(trained).select("hour", ((F.col("present") + (F.col("trained") - F.col("covered")) * math.log(2)) / 2).alias("drift"))
    return posts.join(drift, "hour", "left")


def polarity_words(corpus_lines: DataFrame) -> DataFrame:
    """Per word of the positive and negative training lines: lines that hold it, smoothed log-odds, their standard score and list."""
    positive = (F.col("corpus") == "pos.txt").cast("long")
    lines = corpus_lines.where(F.col("corpus").isin("pos.txt", "neg.txt")).select(positive.alias("positive"), "text")
    words = lines.select("positive", F.explode(F.array_distinct(whitespace_tokens(F.lower(clean_letters(F.col("text")))))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("positive").alias("pos_lines"), F.sum(1 - F.col("positive")).alias("neg_lines"))
    totals = lines.agg((F.sum("positive") + 2).alias("pos_all"), (F.sum(1 - F.col("positive")) + 2).alias("neg_all"))
    p, n = F.col("pos_lines") + 1, F.col("neg_lines") + 1
    scored = counts.join(totals).withColumn("weight", F.log((p / F.col("pos_all")) / (n / F.col("neg_all")))).withColumn("z", F.col("weight") / F.sqrt(1 / p + 1 / n))
    listed = F.when(F.col("z") >= SIGNIFICANT, "positive").when(F.col("z") <= -SIGNIFICANT, "negative")
    return scored.select("word", "pos_lines", "neg_lines", "weight", "z", listed.alias("list"))
