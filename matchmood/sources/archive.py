"""Restore typed records from archived ``Map(...)`` text.

Archived values are not escaped, so a record spans several lines when its
post text does, and values may hold commas, brackets and ``Key -> `` text.
Parsing anchors on the fixed key order: a record starts at a line beginning
``Map(UserTweetCount -> ``, runs to the next such line, and is valid when all
18 separators appear in order and it ends with ``)``.  Each value runs to the
first following separator of the next key.

Lines are assigned to records with a blocked scan (``operators.sequences``),
so a huge file is spread over many tasks; a record's own lines are gathered
with a per-record ``collect_list``, bounded by the size of one record.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.operators.sequences import last_marker
from matchmood.schemas import ARCHIVE_KEYS, RECORD_COLUMNS, RECORD_FIELDS

RECORD_START = f"Map({ARCHIVE_KEYS[0]} -> "
LINE_BLOCK = 4096

# Whole-record pattern: lazy groups take each value up to the first separator
# of the next key; \z anchors the closing bracket at the very end.
RECORD_PATTERN = ("(?s)^" + re.escape("Map(")
                  + ", ".join(re.escape(f"{k} -> ") + "(.*?)" for k in ARCHIVE_KEYS)
                  + re.escape(")") + r"\z")
TYPES = dict(RECORD_FIELDS)


def records_from_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, record) from (file, line_no, line) rows.

    Lines before a file's first record start belong to no record and are
    dropped.
    """
    marked = lines.select(
        "file", F.col("line_no").cast("int").alias("line_no"), "line",
        F.floor(F.col("line_no") / LINE_BLOCK).alias("__block"),
        F.when(F.col("line").startswith(RECORD_START), F.col("line_no").cast("int")).alias("__start"))
    owned = last_marker(marked, ["file"], "line_no", "__block", "__start", "__record")
    owned = owned.where(F.col("__record").isNotNull())
    gathered = owned.groupBy("file", "__record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__lines"))
    return gathered.select("file", F.col("__record").alias("line_no"),
                           F.array_join(F.transform("__lines", lambda x: x["line"]), "\n").alias("record"))


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, record) from archive part files written by ``sinks.archive``.

    Files are split on the record prefix itself, so a multi-line record stays
    whole; the empty piece before each file's first record is dropped.
    """
    sep = "\n" + RECORD_START
    raw = spark.read.option("lineSep", sep).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value"))
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    text = F.when(F.col("value").startswith(RECORD_START), body).otherwise(F.concat(F.lit(RECORD_START), body))
    return raw.where(F.col("value") != "").select("file", text.alias("record"))


def is_valid_record(record) -> F.Column:
    return F.coalesce(record.rlike(RECORD_PATTERN), F.lit(False))


def parse_records(records: DataFrame, key_cols: list[str]) -> DataFrame:
    """Typed 18-field rows of valid records, keyed by ``key_cols``.

    Strings are kept exactly (``N.A.`` stays); integers and the ratio are cast
    with ``try_cast`` so unparseable numbers become null (``Infinity`` and
    ``NaN`` parse as floats).
    """
    valid = records.where(is_valid_record(F.col("record")))
    values = {k: F.regexp_extract(F.col("record"), RECORD_PATTERN, i + 1) for i, k in enumerate(ARCHIVE_KEYS)}
    typed = []
    for name in RECORD_COLUMNS:
        dtype = TYPES[name]
        value = values[name]
        typed.append((value if dtype.typeName() == "string" else value.try_cast(dtype)).alias(name))
    return valid.select(*key_cols, *typed)


def invalid_records(records: DataFrame, key_cols: list[str]) -> DataFrame:
    """Records that do not parse, with their keys and raw text."""
    return records.where(~is_valid_record(F.col("record"))).select(*key_cols, "record")


def restore_archive_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records keyed by file and first line_no, quarantined records)."""
    records = records_from_lines(lines)
    return parse_records(records, ["file", "line_no"]), invalid_records(records, ["file", "line_no"])
