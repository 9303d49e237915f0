"""Model training, scoring and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmood.functions.profile import NOT_AVAILABLE
from matchmood.functions.text import sentence_tokens
from matchmood.operators import bayes as bayes_ops
from matchmood.operators import model_checks
from matchmood.operators.bayes import train_vector_model
from matchmood.operators.scoring import lexicon_hits, with_labels, with_sentence_class
from matchmood.plans.context import JobContext
from matchmood.session import scratch_path
from matchmood.schemas import RECORD_COLUMNS
from matchmood.sources import reference as ref
from matchmood.sources.archive import restore_archive_lines
from matchmood.sources.tables import table_path
from matchmood.sources.text_lines import parse_labelled_csv as parse_csv_lines
from matchmood.sources.text_lines import parse_vector_lines as parse_vectors
from matchmood.sources.text_lines import rejected_vector_lines as rejected_vectors


def write_model(spark: SparkSession, model: DataFrame, name: str) -> DataFrame:
    """Write a model table to the shared folder and read it back (cuts lineage)."""
    path = scratch_path(spark, name)
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three labelled corpus files as one training table, duplicates kept."""
    return bayes_ops.training_corpus(JobContext(spark, tables_dir).table("corpus_lines"))


def train_char_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character-hashed three-class Naive Bayes model, written as a model table."""
    return write_model(spark, JobContext(spark, tables_dir).char_model.to_table(spark).coalesce(1), "char-model")


def train_word_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-hashed three-class Naive Bayes model, written as a model table."""
    return write_model(spark, JobContext(spark, tables_dir).word_model.to_table(spark).coalesce(1), "word-model")


def bayes_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class log scores and the most likely class of every post."""
    ctx = JobContext(spark, tables_dir)
    scored = with_labels(ctx.distinct_posts(["text"]), ctx.refs.lexicon, ctx.char_model, keep_scores=True)
    return scored.select("id", "nb_class", *[f"score_{c}" for c in ctx.char_model.labels])


def lexicon_sentence_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon hits and the 0-4 score of every sentence."""
    ctx = JobContext(spark, tables_dir)
    lex = ctx.refs.lexicon
    rows = ctx.distinct_posts(["text"]).select(
        "id", F.posexplode(sentence_tokens(F.col("text"))).alias("pos", "toks"))
    hits = rows.select("id", (F.col("pos") + 1).cast("int").alias("sentence_no"),
                       lexicon_hits(F.col("toks"), lex.positive).cast("int").alias("hits_pos"),
                       lexicon_hits(F.col("toks"), lex.negative).cast("int").alias("hits_neg"))
    score = F.least(F.lit(4), F.greatest(F.lit(0), 2 + F.col("hits_pos") - F.col("hits_neg")))
    return hits.withColumn("score", score.cast("int"))


def post_sentence_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean of sentence scores per post, folded into three classes."""
    ctx = JobContext(spark, tables_dir)
    return with_sentence_class(ctx.distinct_posts(["text"]), ctx.refs.lexicon, keep_detail=True) \
        .select("id", "n_sentences", "mean_score", "sentence_class")


def ensemble_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-point label from the Naive Bayes class plus the sentence class."""
    ctx = JobContext(spark, tables_dir)
    return with_labels(ctx.distinct_posts(["text"]), ctx.refs.lexicon, ctx.char_model) \
        .select("id", "nb_class", "sentence_class", "label")


def ensemble_label_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-point label from the word-hashed model and sentences split before cleaning."""
    ctx = JobContext(spark, tables_dir)
    return with_labels(ctx.distinct_posts(["text"]), ctx.refs.lexicon, ctx.word_model, corrected=True) \
        .select("id", "nb_class", "sentence_class", "label")


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of the Naive Bayes class against the sentence class."""
    labelled = ensemble_label(spark, tables_dir)
    counts = labelled.groupBy("nb_class", "sentence_class").agg(F.count(F.lit(1)).alias("posts"))
    # at most 3 x 3 rows remain, so a global window over them is trivial
    total = F.sum("posts").over(Window.partitionBy())
    return counts.withColumn("share", F.col("posts") / total)


def score_test_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character-model class, sentence class and ensemble label of each test line."""
    ctx = JobContext(spark, tables_dir)
    lines = ctx.table("corpus_lines").where(F.col("corpus") == "test.txt").select("line_id", "text")
    return with_labels(lines, ctx.refs.lexicon, ctx.char_model) \
        .select("line_id", "text", "nb_class", "sentence_class", "label")


def parse_labelled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted CSV lines parsed into text, nature, class label and field count."""
    return parse_csv_lines(JobContext(spark, tables_dir).table("labelled_csv"))


def write_parsed_vectors(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write valid vectors (``vectors``) and rejected lines with file and line number
    (``rejects``) under ``out_dir``; returns the vectors."""
    lines = JobContext(spark, tables_dir).table("vector_lines")
    parse_vectors(lines).write.mode("overwrite").parquet(f"{out_dir}/vectors")
    rejected_vectors(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/vectors")


def parse_vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 'label,f1 f2 f3' lines as (label, features); rejected lines are reported beside them."""
    return write_parsed_vectors(spark, tables_dir, scratch_path(spark, "vectors"))


def train_bayes_from_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes on ready-made 3-feature vectors, keeping the labels present."""
    vectors = parse_vectors(JobContext(spark, tables_dir).table("vector_lines"))
    return write_model(spark, train_vector_model(vectors, 3), "vector-model")


def evaluate_bayes_on_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class support, tp/fp/fn, precision, recall, F1 and overall accuracy."""
    ctx = JobContext(spark, tables_dir)
    examples = parse_csv_lines(ctx.table("labelled_csv")).where(F.col("label").isNotNull())
    truth = examples.select(F.col("label").alias("truth"), "text")
    scored = with_labels(truth, ctx.refs.lexicon, ctx.char_model).select(F.col("truth").alias("label"), "nb_class")
    cells = scored.groupBy("label", "nb_class").agg(F.count(F.lit(1)).alias("n"))
    classes = spark.createDataFrame([(0,), (1,), (2,)], "label int")
    # every aggregate below runs over at most 3 x 3 confusion cells
    per_label = cells.groupBy("label").agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("nb_class"), F.col("n"))).alias("tp"))
    per_pred = (cells.where(F.col("label") != F.col("nb_class"))
                .groupBy(F.col("nb_class").alias("pred")).agg(F.sum("n").alias("fp"))
                .withColumnRenamed("pred", "label"))
    out = (classes.join(per_label, "label", "left").join(per_pred, "label", "left")
           .fillna(0, ["support", "tp", "fp"]))
    every = Window.partitionBy()
    out = (out.withColumn("fn", F.col("support") - F.col("tp"))
           .withColumn("accuracy", F.try_divide(F.sum("tp").over(every), F.sum("support").over(every)).cast("double"))
           .withColumn("precision", F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double"))
           .withColumn("recall", F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("label", *[F.col(c).cast("bigint") for c in ["support", "tp", "fp", "fn"]],
                      "precision", "recall", f1.cast("double").alias("f1"), "accuracy")


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, lower-cased, de-duplicated words per list with collapsed row counts."""
    return ref.clean_lexicon(JobContext(spark, tables_dir).table("lexicon"))


def cross_validate_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of character and of word features on each fifth of the training lines, by models that never saw it."""
    terms = write_model(spark, model_checks.fold_terms(JobContext(spark, tables_dir).table("corpus_lines")), "fold-terms")
    return model_checks.cross_validate(terms)


def model_drift_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, the classes that the character model gives and how far the posts are from its training corpus."""
    ctx = JobContext(spark, tables_dir)
    posts = with_labels(ctx.distinct_posts(["created_at", "text"]), ctx.refs.lexicon, ctx.char_model)
    return model_checks.drift_by_hour(posts.select("created_at", "text", "nb_class"), ctx.table("corpus_lines")) \
        .select("hour", "posts", "share_0", "share_1", "share_2", "drift")


def write_learned_lexicon(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Learn polarity words; those with a list are also written as a lexicon table in ``out_dir``, for the scoring jobs."""
    words = write_model(spark, model_checks.polarity_words(JobContext(spark, tables_dir).table("corpus_lines")), "polarity-words")
    listed = words.where("list IS NOT NULL").select(F.monotonically_increasing_id().alias("word_id"), "list", "word")
    listed.write.mode("overwrite").parquet(table_path(out_dir, "lexicon"))
    return words


def learn_polarity_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the positive and negative training lines with its log-odds, and the list that it belongs to."""
    return write_learned_lexicon(spark, tables_dir, scratch_path(spark, "learned-lexicon"))


def rescored_archive(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Score the archived posts with today's model; writes the typed archive again with the new labels to ``out_path``."""
    ctx = JobContext(spark, tables_dir)
    typed, _ = restore_archive_lines(ctx.table("archive_lines"))
    text = F.when(F.col("Tweet") == NOT_AVAILABLE, "").otherwise(F.col("Tweet"))
    scored = write_model(spark, with_labels(typed.withColumn("text", text), ctx.refs.lexicon, ctx.char_model), "rescored")
    scored.select("file", "line_no", *[(F.col("label") if c == "SentimentAnalyzed" else F.col(c)).alias(c) for c in RECORD_COLUMNS]).write.mode("overwrite").parquet(out_path)
    return scored.select("file", "line_no", "TweetID", F.col("SentimentAnalyzed").alias("old_label"), "nb_class", "sentence_class", "label")


def rescore_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and current label of every archived post."""
    return rescored_archive(spark, tables_dir, scratch_path(spark, "rescored-archive"))
