"""Parsers for line-oriented text inputs already landed as (file, line_no, line) rows.

Lines are parsed independently with JVM string functions, so parsing is a
projection that scales with the number of lines and needs no ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One CSV field after its comma: a quoted run (doubled quotes inside) or an unquoted run without commas.
# The repeats never give back what they matched, so a long field needs no deep recursion.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
INTEGER = r"^[+-]?\d+$"


def _unquote(field):
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, inner).otherwise(field)


def parse_labelled_csv(lines: DataFrame) -> DataFrame:
    """``Tweets,Nature`` records: text, nature, label (2 positive, 0 negative, else null).

    Line 1 of each file is the header; empty lines are skipped.  A field that
    starts with a double quote runs to its closing quote, keeping commas, with
    doubled quotes standing for one.
    """
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(CSV_FIELD), 1)
    parsed = body.select("file", "line_no", fields.alias("fields"))
    nature = _unquote(F.try_element_at(F.col("fields"), F.lit(2)))
    norm = F.lower(F.trim(nature))
    return parsed.select(
        "file", F.col("line_no").cast("int").alias("line_no"),
        _unquote(F.element_at(F.col("fields"), 1)).alias("text"),
        nature.alias("nature"),
        F.when(norm == "positive", F.lit(2)).when(norm == "negative", F.lit(0))
        .otherwise(F.lit(None)).cast("int").alias("label"),
        F.size("fields").cast("int").alias("n_fields"))


def _vector_parts(lines: DataFrame) -> DataFrame:
    comma = F.instr(F.col("line"), ",")
    label_text = F.when(comma > 0, F.substring(F.col("line"), F.lit(1), comma - 1))
    rest = F.when(comma > 0, F.trim(F.expr("substring(line, instr(line, ',') + 1)"), F.lit(" ")))
    parts = F.when(rest == "", F.array().cast("array<string>")).otherwise(F.split(rest, " +"))
    return lines.select("file", F.col("line_no").cast("int").alias("line_no"), "line",
                        label_text.alias("label_text"), parts.alias("parts"))


def _vector_valid(parts: DataFrame):
    label_ok = F.col("label_text").rlike(INTEGER) & F.col("label_text").try_cast("int").isNotNull()
    feats_ok = (F.size("parts") > 0) & F.forall("parts", lambda p: p.rlike(DECIMAL))
    return F.coalesce(label_ok & feats_ok, F.lit(False))


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """``label,f1 f2 f3`` lines that parse: integer label, one or more decimals."""
    parts = _vector_parts(lines)
    return parts.where(_vector_valid(parts)).select(
        "file", "line_no", F.col("label_text").cast("int").alias("label"),
        F.transform("parts", lambda p: p.cast("double")).alias("features"))


def rejected_vector_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse (including empty ones), with file and line number."""
    parts = _vector_parts(lines)
    return parts.where(~_vector_valid(parts)).select("file", "line_no", "line")
