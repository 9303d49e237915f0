"""Small reference tables folded into plans as constants.

The lexicon, the team aliases and the match keyword lists are parameters of
the scoring job, not data that grows with the post stream.  Each is read once,
its row count is checked against a hard bound, and the values become literal
sets and maps inside the plan (Catalyst turns ``IN`` lists into hash sets).
That keeps every per-post rule a pure column expression: no join, no shuffle,
and the same expression runs in batch replays and in streaming micro-batches.
A table above its bound is rejected with a clear error instead of being
shipped to every task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmood.sources.tables import read_table

MAX_LEXICON_ROWS = 200_000
MAX_ALIAS_ROWS = 100_000
MAX_MATCH_ROWS = 10_000


class ReferenceTooLarge(ValueError):
    """A reference table exceeded the bound that allows folding it into plans."""


def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table after checking it holds at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ReferenceTooLarge(f"{what} holds more than {max_rows} rows; refusing to fold it into the plan")
    return rows


@dataclass(frozen=True)
class Lexicon:
    """Cleaned word lists: polarity words lower-cased, stop words case kept."""
    positive: tuple[str, ...]
    negative: tuple[str, ...]
    stop: tuple[str, ...]


@dataclass(frozen=True)
class Match:
    match_id: int
    team1: str
    team2: str
    keywords: tuple[str, ...]
    starts_at: datetime
    ends_at: datetime

    @property
    def name(self) -> str:
        return f"{self.team1}vs{self.team2}"


@dataclass(frozen=True)
class References:
    lexicon: Lexicon
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)
    matches: tuple[Match, ...] = ()


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (list, word) with word trimmed and lower-cased, empties dropped."""
    word = F.lower(F.trim(F.col("word")))
    return (lexicon.select("list", word.alias("word"))
            .where(F.col("word") != "")
            .groupBy("list", "word").agg(F.count(F.lit(1)).alias("n_rows")))


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Word sets from one scan of the lexicon (no shuffle; the table is small and bounded).

    Cleaning runs as Spark expressions so it equals ``clean_lexicon`` exactly;
    de-duplication of the collected words happens on the driver.
    """
    trimmed = F.trim(F.col("word"))
    rows = bounded_collect(
        lexicon.where(F.col("list").isin("positive", "negative", "stop") & (trimmed != ""))
        .select("list", F.lower(trimmed).alias("folded"), trimmed.alias("word")),
        MAX_LEXICON_ROWS, "lexicon")
    pos = tuple(sorted({r.folded for r in rows if r.list == "positive"}))
    neg = tuple(sorted({r.folded for r in rows if r.list == "negative"}))
    stop = tuple(sorted({r.word for r in rows if r.list == "stop"}))
    return Lexicon(pos, neg, stop)


def load_aliases(team_aliases: DataFrame) -> dict[str, tuple[str, ...]]:
    """Alias values per team exactly as stored (repeats removed)."""
    rows = bounded_collect(team_aliases.select("team", "alias"), MAX_ALIAS_ROWS, "team_aliases")
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r.team, set()).add(r.alias)
    return {team: tuple(sorted(values)) for team, values in out.items()}


def _utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def load_matches(matches: DataFrame) -> tuple[Match, ...]:
    rows = bounded_collect(matches.select("match_id", "team1", "team2", "keywords", "starts_at", "ends_at"),
                           MAX_MATCH_ROWS, "matches")
    return tuple(sorted(
        (Match(int(r.match_id), r.team1, r.team2, tuple(r.keywords or ()),
               r.starts_at, r.ends_at) for r in rows),
        key=lambda m: m.match_id))


def load_references(spark: SparkSession, tables_dir: str) -> References:
    return References(
        lexicon=load_lexicon(read_table(spark, tables_dir, "lexicon")),
        aliases=load_aliases(read_table(spark, tables_dir, "team_aliases")),
        matches=load_matches(read_table(spark, tables_dir, "matches")),
    )
