"""Multinomial Naive Bayes over hashed term frequencies.

Training is a distributed aggregation: features are summed per
``(label, bucket)`` with a map-side partial aggregate, so the shuffle carries
at most ``classes x buckets`` rows per task whatever the corpus size.  Those
per-class sums (bounded by classes and buckets, never by the data) are
collected and smoothed into a small model ``(label, log_prior, log_theta)``.  Scoring folds
the model into the plan as literal arrays, so every post is scored by a JVM
expression with no join, no shuffle and no Python.

With N examples, K classes, N_c examples of class c, T_cj the feature sum of
bucket j in class c and T_c its sum over all D buckets::

    log_prior[c]    = ln((N_c + 1) / (N + K))
    log_theta[c][j] = ln((T_cj + 1) / (T_c + D))
    prediction      = argmax_c log_prior[c] + sum_j tf_j * log_theta[c][j]

Ties go to the lowest label, and predictions are the stored labels themselves
(a model trained on labels 0 and 2 predicts 0 or 2).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.functions.text import WS_RUN, utf16_buckets
from matchmood.schemas import MODEL_SCHEMA
from matchmood.sources.reference import bounded_collect

NUM_BUCKETS = 900
# Training files and the class each one labels.
CORPUS_LABELS = {"neg.txt": 0, "neutral.txt": 1, "pos.txt": 2}
MAX_MODEL_CLASSES = 1_000


def training_corpus(corpus_lines: DataFrame) -> DataFrame:
    """Label the three training files (negative 0, neutral 1, positive 2); keep duplicates."""
    label = F.create_map(*[F.lit(x) for item in CORPUS_LABELS.items() for x in item])[F.col("corpus")]
    return corpus_lines.where(F.col("corpus").isin(*CORPUS_LABELS)).select(
        "line_id", label.cast("int").alias("label"), "text")


def char_counts(examples: DataFrame, text_col: str = "text") -> DataFrame:
    """(label, bucket, tf): UTF-16 code units of each example, summed per class."""
    return (examples.select("label", F.explode(utf16_buckets(F.col(text_col), NUM_BUCKETS)).alias("bucket"))
            .groupBy("label", "bucket").agg(F.count(F.lit(1)).cast("double").alias("tf")))


def hashed_words(df: DataFrame, text_col: str = "text", out_col: str = "word_vec") -> DataFrame:
    """Add a sparse vector of hashed word frequencies.

    Words are whitespace-separated pieces, case kept.  Hashing is MurmurHash3
    (x86, 32-bit, seed 42) of the UTF-8 bytes, non-negative mod 900, as in
    Spark ML's ``HashingTF``.
    """
    words_col = f"__{out_col}_words"
    with_words = df.withColumn(words_col, F.filter(
        F.split(F.coalesce(F.col(text_col), F.lit("")), WS_RUN), lambda t: t != F.lit("")))
    return HashingTF(inputCol=words_col, outputCol=out_col, numFeatures=NUM_BUCKETS).transform(with_words).drop(words_col)


def word_tf(df: DataFrame, text_col: str = "text", out_col: str = "word_tf") -> DataFrame:
    """Add the frequencies of ``hashed_words`` as a dense array."""
    vec_col = f"__{out_col}_vec"
    return hashed_words(df, text_col, vec_col).withColumn(out_col, vector_to_array(F.col(vec_col))).drop(vec_col)


def word_counts(examples: DataFrame, text_col: str = "text") -> DataFrame:
    """(label, bucket, tf): hashed words summed per class with a vector aggregate."""
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), WS_RUN), lambda t: t != F.lit(""))
    with_words = examples.select("label", words.alias("words"))
    hashed = HashingTF(inputCol="words", outputCol="tf_vec", numFeatures=NUM_BUCKETS).transform(with_words)
    sums = hashed.groupBy("label").agg(Summarizer.sum(F.col("tf_vec")).alias("tf_sum"))
    return (sums.select("label", F.posexplode(vector_to_array(F.col("tf_sum"))).alias("bucket", "tf"))
            .where(F.col("tf") > 0))


def fit(counts: DataFrame, examples: DataFrame, num_features: int,
        classes: list[int] | None = None) -> "NaiveBayesModel":
    """Fit from per-class feature sums.

    ``counts``: (label, bucket, tf) already summed per class, buckets 0-based.
    ``examples``: one row per example with its label.  ``classes``: the labels
    to model (default: the labels present).  Both inputs are reduced by Spark
    to at most ``classes x num_features`` numbers, which are collected (size
    checked) and smoothed on the driver, as MLlib does with its per-class sums.
    """
    n_rows = bounded_collect(examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")),
                             MAX_MODEL_CLASSES, "model classes")
    n_c = {int(r.label): int(r.n) for r in n_rows}
    labels = sorted(classes if classes is not None else n_c)
    sums = {label: [0.0] * num_features for label in labels}
    for r in bounded_collect(counts, MAX_MODEL_CLASSES * num_features, "model feature sums"):
        if int(r.label) in sums:
            sums[int(r.label)][int(r.bucket)] += float(r.tf)
    total, k = sum(n_c.get(label, 0) for label in labels), len(labels)
    priors, thetas = [], []
    for label in labels:
        t_c = sum(sums[label])
        priors.append(math.log((n_c.get(label, 0) + 1) / (total + k)))
        thetas.append(tuple(math.log((t + 1) / (t_c + num_features)) for t in sums[label]))
    return NaiveBayesModel(tuple(labels), tuple(priors), tuple(thetas))


def train_char_model(corpus_lines: DataFrame) -> "NaiveBayesModel":
    """Character-hashed model of the corpus files (labels 0, 1, 2)."""
    examples = training_corpus(corpus_lines)
    return fit(char_counts(examples), examples, NUM_BUCKETS, sorted(CORPUS_LABELS.values()))


def train_word_model(corpus_lines: DataFrame) -> "NaiveBayesModel":
    """Word-hashed model of the corpus files (labels 0, 1, 2)."""
    examples = training_corpus(corpus_lines)
    return fit(word_counts(examples), examples, NUM_BUCKETS, sorted(CORPUS_LABELS.values()))


def train_vector_model(vectors: DataFrame, num_features: int = 3) -> DataFrame:
    """Model table of ready-made vectors (label, features): rows with exactly
    ``num_features`` non-negative features; classes are the labels present,
    however many, so the model stays a table."""
    usable = vectors.where((F.size("features") == num_features)
                           & F.forall("features", lambda x: x >= 0))
    sums = F.array(*[F.sum(F.col("features")[i]) for i in range(num_features)])
    classes = usable.groupBy("label").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums"))
    total = classes.agg(F.sum("n").alias("examples"), F.count(F.lit(1)).alias("classes"))
    all_features = F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x)
    return classes.join(total).select(  # ``total`` is a single row
        "label", F.log((F.col("n") + 1) / (F.col("examples") + F.col("classes"))).alias("log_prior"),
        F.transform("sums", lambda x: F.log((x + 1) / (all_features + num_features))).alias("log_theta"))


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted model held as constants for scoring expressions."""
    labels: tuple[int, ...]
    log_prior: tuple[float, ...]
    log_theta: tuple[tuple[float, ...], ...]

    @classmethod
    def from_table(cls, model: DataFrame) -> "NaiveBayesModel":
        rows = sorted(bounded_collect(model, MAX_MODEL_CLASSES, "model table"), key=lambda r: r.label)
        return cls(tuple(int(r.label) for r in rows), tuple(float(r.log_prior) for r in rows),
                   tuple(tuple(float(x) for x in r.log_theta) for r in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The model as a table (label, log_prior, log_theta)."""
        rows = [(label, prior, list(theta))
                for label, prior, theta in zip(self.labels, self.log_prior, self.log_theta)]
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    def _theta(self, i: int) -> Column:
        return F.array(*[F.lit(x) for x in self.log_theta[i]])

    def scores_from_buckets(self, buckets: Column) -> list[Column]:
        """One log score per class for an ``array<int>`` of 0-based buckets (one per unit)."""
        out = []
        for i in range(len(self.labels)):
            theta = self._theta(i)
            total = F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.element_at(theta, b + 1))
            out.append(F.lit(self.log_prior[i]) + total)
        return out

    def scores_from_dense(self, tf: Column) -> list[Column]:
        """One log score per class for a dense ``array<double>`` of term frequencies."""
        out = []
        for i in range(len(self.labels)):
            dot = F.aggregate(F.zip_with(tf, self._theta(i), lambda x, t: x * t), F.lit(0.0),
                              lambda acc, v: acc + v)
            out.append(F.lit(self.log_prior[i]) + dot)
        return out

    def scores_from_sparse(self, tf: Column) -> list[Column]:
        """One log score per class for a sparse vector of term frequencies; only the buckets it holds cost time."""
        held = F.unwrap_udt(tf)
        out = []
        for i in range(len(self.labels)):
            theta = self._theta(i)
            terms = F.zip_with(held["indices"], held["values"], lambda bucket, n: n * F.element_at(theta, bucket + 1))
            out.append(F.lit(self.log_prior[i]) + F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v))
        return out

    def predict(self, scores: list[Column]) -> Column:
        """Label with the largest score; ties go to the lowest label."""
        best_label = F.lit(self.labels[0])
        best = scores[0]
        for label, score in zip(self.labels[1:], scores[1:]):
            best_label = F.when(score > best, F.lit(label)).otherwise(best_label)
            best = F.greatest(best, score)
        return best_label.cast("int")
