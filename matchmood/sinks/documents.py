"""Index-ready JSON documents in one folder per match, named ``<team1>vs<team2>``.

A document is the 18-field record as a JSON object; its id is ``TweetID``.  Files are JSON lines, below the match by the hour in
which the post was created, and hold one document per post: what is delivered again replaces its document, what is deleted goes.
So a folder can be loaded into a search index as it stands.

Streams keep a small table beside the folders, with the arrival time of each post's copy and the folders it is in.  It decides
whether a copy is newer than the one written, also if copies come in another order, and finds the documents of deleted posts.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from matchmood.functions.profile import ISO_MILLIS_OFFSET, finite_or_null
from matchmood.schemas import RECORD_COLUMNS
from matchmood.sinks.folders import MatchFolders
from matchmood.sinks.keyed_table import KeyedTable, hour_slice

JSON_OPTIONS = {"ignoreNullFields": "false"}
ARRIVALS = StructType([StructField("id", LongType()), StructField("received_at", TimestampType()), StructField("record_id", LongType()),
                       StructField("slice", StringType()), StructField("matches", ArrayType(StringType()))])


def json_ready(records: DataFrame) -> DataFrame:
    """Records with the ratio's Infinity and NaN replaced by null."""
    return records.withColumn("UserFollowersRatio", finite_or_null(F.col("UserFollowersRatio")))


def document_body(columns: list[str] | None = None) -> Column:
    """JSON text of the record fields, nulls written as JSON null."""
    cols = columns or RECORD_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def index_documents(records: DataFrame) -> DataFrame:
    """(match, TweetID, doc) for every enriched record."""
    return json_ready(records).select("match", "TweetID", document_body().alias("doc"))


def document_id(value: Column) -> Column:
    return F.get_json_object(value, "$.TweetID").cast("bigint")


def hourly_lines(records: DataFrame) -> DataFrame:
    """match, hour and value (the document) of enriched records with their created_at."""
    return json_ready(records).select("match", hour_slice(F.col("created_at")).alias("hour"), document_body().alias("value"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All documents: match, TweetID and doc."""
    return MatchFolders(spark, path).read().select("match", document_id(F.col("value")).alias("TweetID"), F.col("value").alias("doc"))


def update_index(spark: SparkSession, path: str, records: DataFrame, arrivals: DataFrame, deleted: DataFrame | None, batch: str) -> None:
    """Bring the index up to date with one batch of posts and delete notices.

    ``arrivals`` has the latest copy of each post in the batch, matching or not: id, received_at, record_id (decides between
    equal times; null for none) and created_at.  ``records`` are the enriched records of those copies that match.  ``deleted`` has
    ids, if any are known; they stay deleted, also if their post comes later.  Merging a batch again changes nothing.
    """
    index, table = MatchFolders(spark, path), KeyedTable(spark, f"{path.rstrip('/')}/_arrivals", ARRIVALS, ["received_at", "record_id"])
    index.finish()
    matches = records.groupBy(F.col("TweetID").alias("id")).agg(F.sort_array(F.collect_set("match")).alias("matches"))
    rows = arrivals.withColumn("slice", hour_slice(F.col("created_at"))).join(matches, "id", "left")
    base = table.before(batch)
    version = table.merge(rows, deleted, batch)

    newest = come = table.incoming(version.number)
    if base:  # some may be older than what is known
        now = table.read(version, version.touched).select("id", "received_at", "record_id")
        newest = come.join(now, (come["id"] == now["id"]) & (come["received_at"] == now["received_at"]) & come["record_id"].eqNullSafe(now["record_id"]), "left_semi")
    changed = newest.select("id")
    if deleted is not None:
        changed = changed.union(deleted.select(F.col("id").cast("bigint")))
    places = table.read(base).join(changed, "id", "left_semi").unionByName(newest)
    touched = {(r.match, r.slice) for r in places.select(F.explode("matches").alias("match"), "slice").distinct().collect()}
    kept = index.read(touched).withColumn("id", document_id(F.col("value"))).join(changed, "id", "left_anti")
    if base or deleted is not None:
        fresh = records.join(newest.select(F.col("id").alias("TweetID")), "TweetID", "left_semi")
    else:  # nothing came before that could be newer
        fresh = records.where("TweetID IS NOT NULL")
    index.replace(kept.select("match", "hour", "value").unionByName(hourly_lines(fresh)), touched)


def _bounds(start: datetime, end: datetime) -> tuple[datetime, datetime]:
    """UTC-aware range bounds (naive bounds are read as UTC), checked.

    Stored documents carry created_at as millisecond text, so bounds must be
    whole milliseconds for the range test on stored text to be exact.
    """
    start, end = (t.astimezone(timezone.utc) if t.tzinfo else t.replace(tzinfo=timezone.utc)
                  for t in (start, end))
    if start.microsecond % 1000 or end.microsecond % 1000:
        raise ValueError("backfill bounds must be whole milliseconds")
    if not start < end:
        raise ValueError("backfill range is empty")
    return start, end


def _in_range(created: Column, start: datetime, end: datetime) -> Column:
    return (created >= F.lit(start)) & (created < F.lit(end))


def record_created_at(text: Column) -> Column:
    """Time of creation, to the millisecond, from a record's StatusCreatedAt."""
    return F.to_timestamp(text, ISO_MILLIS_OFFSET)


def _stored_created_at() -> Column:
    return record_created_at(F.get_json_object("value", "$.StatusCreatedAt"))


def _folders_in_range(spark: SparkSession, index: MatchFolders, start: datetime, end: datetime) -> set[tuple[str, str]]:
    """Folders whose hour overlaps the range."""
    there = index.folders()
    first, last = spark.range(1).select(*[hour_slice(F.lit(t)) for t in (start, end - timedelta(microseconds=1))]).first()
    return {(match, hour) for match, hour in there if first <= hour <= last}


def backfill_documents(spark: SparkSession, records: DataFrame, path: str, start: datetime, end: datetime, gathered: bool = False,
                       compression: str | None = None) -> None:
    """Replace the documents of ``[start, end)`` under ``path``.

    ``records`` carry the enriched fields, ``match`` and ``created_at``.  Documents of that range that aren't among them go,
    documents outside the range stay.  Records read from a table by match and hour are ``gathered``: they need no shuffle.
    """
    start, end = _bounds(start, end)
    index = MatchFolders(spark, path, compression=compression)
    fresh = hourly_lines(records.where(_in_range(F.col("created_at"), start, end)))
    touched = _folders_in_range(spark, index, start, end) | {tuple(r) for r in fresh.select("match", "hour").distinct().collect()}
    kept = index.read(touched).where(~_in_range(_stored_created_at(), start, end))
    index.replace(kept.unionByName(fresh), touched, gathered)


def read_documents_in_range(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """(match, TweetID, doc) of stored documents created in ``[start, end)``."""
    start, end = _bounds(start, end)
    index = MatchFolders(spark, path)
    rows = index.read(_folders_in_range(spark, index, start, end)).where(_in_range(_stored_created_at(), start, end))
    return rows.select("match", document_id(F.col("value")).alias("TweetID"), F.col("value").alias("doc"))


def write_partitioned_table(records: DataFrame, path: str) -> None:
    """Write records partitioned by match and hour, replacing only the partitions written."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("match", "hour").parquet(path))
