"""Erase posts from the stores that scoring jobs have written.

Each store says how to find the post ids in its records.  Only folders that hold one of the ids are written anew, without it.  A run
that stops midway is finished by the next one, and running again erases nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchmood.schemas import ARCHIVE_KEYS, RECORD_FIELDS
from matchmood.sinks.documents import document_id
from matchmood.sinks.folders import NO_HOUR, MatchFolders
from matchmood.sources.archive import read_archive_files


def archived_id(record: Column) -> Column:
    """The post id of an archived ``Map(...)`` record; it comes before all free text but the client."""
    return F.regexp_extract(record, rf", {ARCHIVE_KEYS[5]} -> (-?\d+), ", 1).try_cast("bigint")


class ArchiveFolders(MatchFolders):
    """The text archive: records of several lines, one folder per match."""

    def __init__(self, spark: SparkSession, root: str, compression: str | None = None):
        super().__init__(spark, root, hourly=False, named="match={}", compression=compression)

    def read_folder(self, match: str, hours: list[str]) -> DataFrame:
        return read_archive_files(self.spark, self.folder(match)).select(F.lit(NO_HOUR).alias("hour"), F.col("record").alias("value"))


def store(spark: SparkSession, kind: str, root: str, compression: str | None = None) -> tuple[MatchFolders, Column]:
    """The folders of a store and its records' post id; ``kind`` is index, table or archive, ``compression`` that of new text files."""
    if kind == "index":
        return MatchFolders(spark, root, compression=compression), document_id(F.col("value"))
    if kind == "archive":
        return ArchiveFolders(spark, root, compression), archived_id(F.col("value"))
    fields = StructType([StructField(name, dtype) for name, dtype in RECORD_FIELDS])
    return MatchFolders(spark, root, fields, "parquet", named="match={}"), F.col("TweetID")


def erase(spark: SparkSession, kind: str, root: str, ids: DataFrame, compression: str | None = None) -> None:
    """Remove the records of all posts in ``ids`` (column id) from a store; name the compression of its text files, if any."""
    folders, post_id = store(spark, kind, root, compression)
    gone = ids.select(F.col("id").alias("erased_id")).distinct()
    held = folders.read().select("match", "hour", post_id.alias("erased_id")).join(gone, "erased_id", "left_semi")
    touched = {tuple(r) for r in held.select("match", "hour").distinct().collect()}
    kept = folders.read(touched).withColumn("erased_id", post_id).join(gone, "erased_id", "left_anti")
    folders.replace(kept, touched, gathered=True)


def records_per_match(spark: SparkSession, kind: str, root: str) -> DataFrame:
    """match and records of a store, as read from its files."""
    return store(spark, kind, root)[0].read().groupBy("match").agg(F.count("*").alias("records"))
