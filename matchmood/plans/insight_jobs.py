"""What the posts say beyond the tracked matches: themes, influential accounts, keywords worth tracking, and new training texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmood.operators.audience import influence
from matchmood.operators.bayes import CORPUS_LABELS
from matchmood.operators.emoji_labels import label_by_emoji
from matchmood.operators.themes import find_themes
from matchmood.operators.tracking import suggest_keywords
from matchmood.plans.context import JobContext
from matchmood.session import scratch_path


def rank_influential_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every account, judged by who mentions and retweets it."""
    return influence(spark, JobContext(spark, tables_dir).distinct_posts(["text", "user"]))


def suggest_match_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten words per match that tracking should add, with the posts that each would bring."""
    ctx = JobContext(spark, tables_dir)
    return suggest_keywords(ctx.distinct_posts(["created_at", "text", "user"]), ctx.refs.matches)


def write_emoji_corpus(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write neg.txt, neutral.txt and pos.txt under ``out_dir``, one text a line; returns the labelled posts."""
    ctx = JobContext(spark, tables_dir)
    label_by_emoji(ctx.distinct_posts(["created_at", "text"]), ctx.refs.lexicon).write.parquet(f"{out_dir}/labelled")
    labelled = spark.read.parquet(f"{out_dir}/labelled")
    for name, label in CORPUS_LABELS.items():
        labelled.where(f"label = {label}").select("text").write.text(f"{out_dir}/{name}")
    return labelled


def build_emoji_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts for the sentiment model, labelled by the emoji of their authors."""
    return write_emoji_corpus(spark, tables_dir, scratch_path(spark, "emoji-corpus"))


def write_themes(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Sort all posts into themes; the themes' sizes and typical words are written to ``out_path``."""
    themes, described = find_themes(spark, JobContext(spark, tables_dir).distinct_posts(["text"]))
    described.write.parquet(out_path)
    return themes


def group_posts_into_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme of every post with words."""
    return write_themes(spark, tables_dir, scratch_path(spark, "theme-words"))
