"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what its predecessor kept, written as Parquet and read again, so a failed run can go on from the last
stage that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.llm import decontamination, minhash_dedup, packing, substring_dedup, toxicity
from matchmood.llm.components import saved
from matchmood.llm.queries import tokenizer_file
from matchmood.sources.tables import read_table

#: Words of a passage that is removed when an earlier document holds it.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a tagger fitted on the labelled ones finds toxic."""
    field = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs, field, "text", F.struct("*").alias("row"))
    return scored.where(F.col("toxicity") < toxicity.TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates; equal rows count once."""
    found = minhash_dedup.near_duplicates(docs)
    if not found.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates()
    return docs.join(saved(found.where(~F.col("kept")).select("doc_id").distinct(), "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of at least 50 words that an earlier document holds; other texts stay as they are."""
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row")
    done = substring_dedup.remove_repeats(docs, "doc_id", "text", PASSAGE_WORDS, rest, F.col("text").isNull().alias("no_text"), keep_spacing=True)
    changed = {"text": F.when(~F.col("no_text"), F.col("kept_text")),
               "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept_text")).otherwise(F.col("row.n_chars"))}
    return done.select(*[changed.get(name, F.col(f"row.`{name}`")).cast(kind).alias(name) for name, kind in docs.dtypes])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(saved(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 2048 token ids."""
    return packing.pack(docs, tokenizer_file(), end_id=1)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("repeated_passages", cut_repeats),
          ("benchmark_leaks", drop_leaks), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
