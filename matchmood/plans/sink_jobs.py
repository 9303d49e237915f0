"""Jobs that write outputs: index documents, analyst tables and the text archive.

Each job writes under a folder it is given (or, when run by name with
``(spark, tables_dir)``, a fresh folder under the session's shared checkpoint
folder) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.plans.context import JobContext
from matchmood.schemas import ARCHIVE_KEYS, RECORD_COLUMNS
from matchmood.session import scratch_path
from matchmood.sinks import archive as archive_sink
from matchmood.sinks import documents as docs
from matchmood.sinks import erasure
from matchmood.sources import archive as archive_source
from matchmood.sources import feed as feed_source
from matchmood.sources.reference import Match
from matchmood.sources.tables import table_path

#: Of text stores that are written again as a whole.
TEXT_COMPRESSION = "gzip"


def match_day(matches: tuple[Match, ...]) -> tuple[datetime, datetime]:
    """Whole UTC days covering every match, as a [start, end) range."""
    first = min(_utc(m.starts_at) for m in matches)
    last = max(_utc(m.ends_at) for m in matches)
    start = first.replace(hour=0, minute=0, second=0, microsecond=0)
    end = last.replace(hour=0, minute=0, second=0, microsecond=0)
    if end < last:
        end += timedelta(days=1)
    return start, end


def _utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc)  # times that Spark collected are local and carry no zone


def backfill(spark: SparkSession, tables_dir: str, out_path: str, start: datetime, end: datetime) -> DataFrame:
    """Rebuild the documents of posts created in ``[start, end)`` under ``out_path``.

    Reruns of the same range replace its documents; other ranges are untouched.
    Returns the stored documents of the range.
    """
    records = JobContext(spark, tables_dir).records()
    docs.backfill_documents(spark, records, out_path, start, end)
    return docs.read_documents_in_range(spark, out_path, start, end)


def backfill_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents for the whole match day, rebuilt from landed posts."""
    ctx = JobContext(spark, tables_dir)
    start, end = match_day(ctx.refs.matches)
    return backfill(spark, tables_dir, scratch_path(spark, "index-backfill"), start, end)


def write_posts_by_match(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Write enriched records partitioned by match and hour; rerunning replaces partitions."""
    records = JobContext(spark, tables_dir).records()
    rows = records.select(*RECORD_COLUMNS, "match", F.date_trunc("hour", "created_at").alias("hour"))
    docs.write_partitioned_table(rows, table_path)
    return spark.read.parquet(table_path)


def posts_by_match_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysts' table of enriched records, partitioned by match and hour."""
    table = write_posts_by_match(spark, tables_dir, scratch_path(spark, "posts-by-match"))
    return table.select(*RECORD_COLUMNS, "match", "hour")


def write_archive(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write enriched records as Map(...) part files, one folder per match; return them read back."""
    records = JobContext(spark, tables_dir).records()
    archive_sink.write_archive(archive_sink.archive_records(records), out_path)
    return read_written_archive(spark, out_path)


def read_written_archive(spark: SparkSession, path: str) -> DataFrame:
    """(match, TweetID, record) from archive part files."""
    files = archive_source.read_archive_files(spark, path)
    match = F.regexp_extract(F.col("file"), r"/match=([^/]+)/[^/]*$", 1)
    return files.select(F.url_decode(match).alias("match"), erasure.archived_id(F.col("record")).alias("TweetID"), "record")


def archive_enriched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records written as unescaped Map(...) text, read back as written."""
    return write_archive(spark, tables_dir, scratch_path(spark, "archive"))


def restore(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Restore archived lines into a typed table and a quarantine table under ``out_path``."""
    lines = JobContext(spark, tables_dir).table("archive_lines")
    typed, quarantined = archive_source.restore_archive_lines(lines)
    typed.write.mode("overwrite").parquet(f"{out_path}/records")
    quarantined.write.mode("overwrite").parquet(f"{out_path}/quarantine")
    return spark.read.parquet(f"{out_path}/records")


def restore_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 18-field records rebuilt from the archived lines."""
    return restore(spark, tables_dir, scratch_path(spark, "restored-archive"))


def reindex_records(restored: DataFrame) -> DataFrame:
    """One JSON document per TweetID from restored records.

    Duplicates keep the later StatusCreatedAt text, then the larger
    (file, line_no).  The ratio's Infinity and NaN become null; N.A. stays.
    """
    keyed = restored.where(F.col("TweetID").isNotNull())
    order = F.struct("StatusCreatedAt", "file", "line_no")
    best = keyed.groupBy("TweetID").agg(F.max_by(F.struct(*RECORD_COLUMNS), order).alias("r"))
    flat = docs.json_ready(best.select("r.*"))
    return flat.select("TweetID", F.to_json(F.struct(*[F.col(k) for k in ARCHIVE_KEYS]),
                                            docs.JSON_OPTIONS).alias("doc"))


def reindex_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index-ready JSON documents from the restored archive, keyed by post id."""
    lines = JobContext(spark, tables_dir).table("archive_lines")
    typed, _ = archive_source.restore_archive_lines(lines)
    return reindex_records(typed)


def deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that delete notices in the feed's files name."""
    feed = spark.read.parquet(*[table_path(tables_dir, f"feed_file_{k}") for k in range(1, 6)])
    return feed_source.delete_notices(feed_source.classify(feed)).select("id").distinct()


def erase_deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write index documents, analysts' table and text archive, then erase deleted posts from all three; records kept and erased.

    The table is written first, and the two text stores from it.  Their files are compressed: an erasure writes most of them again.
    """
    ctx = JobContext(spark, tables_dir)
    paths = {kind: scratch_path(spark, f"erasure-{kind}") for kind in ("index", "table", "archive")}
    write_posts_by_match(spark, tables_dir, paths["table"])
    records = erasure.store(spark, "table", paths["table"])[0].read().withColumn("created_at", docs.record_created_at(F.col("StatusCreatedAt")))
    docs.backfill_documents(spark, records, paths["index"], *match_day(ctx.refs.matches), gathered=True, compression=TEXT_COMPRESSION)
    archive_sink.write_archive(archive_sink.archive_records(records), paths["archive"], TEXT_COMPRESSION)
    ids_at, found = scratch_path(spark, "deleted-ids"), []
    deleted_posts(spark, tables_dir).write.parquet(ids_at)
    for kind, path in paths.items():
        before = erasure.records_per_match(spark, kind, path).collect()  # one small row per match
        erasure.erase(spark, kind, path, spark.read.parquet(ids_at), TEXT_COMPRESSION)
        after = {r.match: r.records for r in erasure.records_per_match(spark, kind, path).collect()}
        found += [(kind, r.match, after.get(r.match, 0), r.records - after.get(r.match, 0)) for r in before]
    return spark.createDataFrame(found, "store string, match string, kept bigint, erased bigint")
