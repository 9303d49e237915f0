"""Archive of enriched records as ``Map(Key -> value, ...)`` text part files.

This is the older run's on-disk format: one record per row, the 18 fields in a
fixed key order, values as plain text with no escaping (a multi-line post text
makes a multi-line record).  Files are written with one folder per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmood.functions.profile import NOT_AVAILABLE
from matchmood.schemas import ARCHIVE_KEYS
from matchmood.sinks.folders import compressed

RECORD_PREFIX = "Map("


def archive_value(col: Column) -> Column:
    """Plain text of a field: integers in decimal, floats as Java prints them
    (shortest round-trip digits, ``1.0E-4`` style below 0.001, ``Infinity``,
    ``NaN``), null as ``N.A.``."""
    return F.coalesce(col.cast("string"), F.lit(NOT_AVAILABLE))


def archive_record(keys: list[str] | None = None) -> Column:
    """``Map(K1 -> v1, K2 -> v2, ...)`` over the record columns in archive key order."""
    pairs = []
    for i, key in enumerate(keys or ARCHIVE_KEYS):
        pairs += ([F.lit(", ")] if i else []) + [F.lit(f"{key} -> "), archive_value(F.col(key))]
    return F.concat(F.lit(RECORD_PREFIX), *pairs, F.lit(")"))


def archive_records(records: DataFrame) -> DataFrame:
    """(match, TweetID, record) for enriched records."""
    return records.select("match", "TweetID", archive_record().alias("record"))


def write_archive(archived: DataFrame, path: str, compression: str | None = None) -> None:
    """Write records as text part files, one folder per match, replacing those folders."""
    (compressed(archived.select(F.col("record").alias("value"), "match").write, compression).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("match").text(path))
