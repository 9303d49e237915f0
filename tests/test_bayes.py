"""Naive Bayes training and scoring against pyspark.ml and by hand."""

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from matchmood.operators.bayes import NaiveBayesModel, fit, hashed_words, train_vector_model, word_counts, word_tf
from matchmood.plans import model_jobs


def test_vector_model_keeps_labels_and_matches_formula(spark):
    rows = [(0, [1.0, 0.0, 2.0]), (0, [3.0, 1.0, 0.0]), (2, [0.0, 4.0, 1.0])]
    vectors = spark.createDataFrame(rows, "label int, features array<double>")
    model = {r.label: r for r in train_vector_model(vectors, 3).collect()}
    assert set(model) == {0, 2}
    assert math.isclose(model[0].log_prior, math.log(3 / 5))
    assert math.isclose(model[2].log_prior, math.log(2 / 5))
    t0 = [4.0, 1.0, 2.0]
    assert all(math.isclose(a, math.log((t + 1) / (7 + 3))) for a, t in zip(model[0].log_theta, t0))


def test_predictions_agree_with_spark_ml(spark):
    rows = [(0, [3.0, 0.0, 1.0, 0.0]), (0, [2.0, 1.0, 0.0, 0.0]), (1, [0.0, 2.0, 2.0, 1.0]),
            (1, [0.0, 3.0, 1.0, 0.0]), (2, [1.0, 0.0, 0.0, 4.0]), (2, [0.0, 0.0, 1.0, 3.0])]
    examples = spark.createDataFrame(rows, "label int, features array<double>")
    counts = (examples.select("label", F.posexplode("features").alias("bucket", "tf"))
              .groupBy("label", "bucket").agg(F.sum("tf").alias("tf")))
    model = fit(counts, examples, 4)
    probe = spark.createDataFrame([([1.0, 1.0, 0.0, 0.0],), ([0.0, 1.0, 3.0, 0.0],), ([0.0, 0.0, 0.0, 2.0],)],
                                  "tf array<double>")
    ours = [r.p for r in probe.select(model.predict(model.scores_from_dense(F.col("tf"))).alias("p")).collect()]
    ml_train = spark.createDataFrame([(float(l), Vectors.dense(f)) for l, f in rows], ["label", "features"])
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(ml_train)
    ml_probe = spark.createDataFrame([(Vectors.dense(r.tf),) for r in probe.collect()], ["features"])
    theirs = [int(r.prediction) for r in ml.transform(ml_probe).collect()]
    assert ours == theirs


def test_sparse_scores_equal_dense_scores(spark):
    model = NaiveBayesModel((0, 2), (-0.5, -1.0), tuple(tuple(-1.0 - (i * k) % 7 / 3 for i in range(900)) for k in (3, 5)))
    texts = spark.createDataFrame([("one two two three",), ("",), (None,), ("  x ",)], "text string")
    both = word_tf(hashed_words(texts, out_col="vec"), out_col="dense")
    scored = both.select(F.array(*model.scores_from_dense(F.col("dense"))).alias("dense"), F.array(*model.scores_from_sparse(F.col("vec"))).alias("sparse")).collect()
    assert [r.sparse for r in scored] == [r.dense for r in scored]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = 0
        for i, b in enumerate(tail):
            k |= b << (8 * i)
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_word_buckets_follow_murmur3(spark):
    texts = ["Great win  tonight", "héllo wörld 😍 ab", "a bc def ghij klmno"]
    df = spark.createDataFrame([(0, t) for t in texts], "label int, text string")
    got = {(r.bucket, r.tf) for r in word_counts(df).collect()}
    expected = {}
    for t in texts:
        for w in t.split():
            b = murmur3_32(w.encode("utf-8")) % 900
            expected[b] = expected.get(b, 0) + 1
    assert got == {(b, float(n)) for b, n in expected.items()}


def test_models_are_written_by_as_many_tasks_as_made_them(spark):
    assert len(model_jobs.write_model(spark, spark.range(100).repartition(4), "spread-model").inputFiles()) == 4
