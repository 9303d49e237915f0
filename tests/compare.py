"""Compare a Spark job's rows with rows of its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

PROJECT_TABLES = ["posts", "post_feed", "corpus_lines", "labelled_csv", "vector_lines", "archive_lines",
                  "lexicon", "team_aliases", "matches"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table as a view, session zone UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def canon(value, places: int = 6):
    """Hashable, engine-neutral form of a value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, places) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "Infinity" if value > 0 else "-Infinity"
        return round(value, places)
    if isinstance(value, Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item"):
        return canon(value.item(), places)
    if isinstance(value, str) and value.startswith("{") and value.endswith("}"):
        try:
            return ("json", canon(json.loads(value), places))
        except ValueError:
            return value
    return value


def spark_rows(df, places: int = 6) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(canon(v, places) for v in r) for r in rows)


def duck_rows(con, sql: str, places: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(v, places) for v in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, places: int = 6, show: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows, else a short report."""
    s_cols, s_rows = spark_rows(spark_df, places)
    d_cols, d_rows = duck_rows(con, sql, places)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())
    only_d = list((d_rows - s_rows).elements())
    lines = [f"rows: spark {sum(s_rows.values())}, sql {sum(d_rows.values())}; "
             f"only in spark {len(only_s)}, only in sql {len(only_d)}"]
    lines += [f"  spark: {r}" for r in sorted(only_s, key=repr)[:show]]
    lines += [f"  sql:   {r}" for r in sorted(only_d, key=repr)[:show]]
    return "\n".join(lines)
