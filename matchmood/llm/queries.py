"""The operators applied to whole tables, with the parameters of a production run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmood.llm import decontamination, embedding_dedup, html_extraction, minhash_dedup, mixing, packing, phrases, substring_dedup, token_files, toxicity, warc
from matchmood.session import scratch_path
from matchmood.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in the tokenizer folder, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, and what is left without passages of 13 words that an earlier document holds."""
    done = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), length=13)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back: place, length and checksum of each document."""
    shards = token_files.write_token_files(read_table(spark, tables_dir, "documents"), scratch_path(spark, "tokens"),
                                           tokenizer_file(), end_id=0)
    return token_files.read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids: the place of each piece."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archive bundles, then read them back: size, digest and type of each record."""
    index = warc.write_bundles(read_table(spark, tables_dir, "pages"), scratch_path(spark, "bundles"))
    return warc.read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75% the same."""
    return minhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=5, percent=75)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; a quarter of them, by a checksum of the id, is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    field = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, field, "text", F.col("doc_id"), held_out.alias("held_out"))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"), "toxic_spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return html_extraction.extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of two to four words in each language, with their counts."""
    found = phrases.collocations(read_table(spark, tables_dir, "documents"), least=30, top=2000, covered=80)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources with weights 1, 2, 3, 1, 2, 3 and so on by name, as many words as there are; no text more than three times."""
    docs = read_table(spark, tables_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # over one row a source
    weights = docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)
    return mixing.mix(docs, weights).select("doc_id", "size", "source_size", "target", "taken")
