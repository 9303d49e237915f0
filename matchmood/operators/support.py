"""Team mention counts and the supported team.

Alias sets are folded into the plan per team as hash-set ``IN`` lists and
picked with a ``CASE`` on the row's team, so counting is a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _in_set(values):
    return lambda t: t.isin(*values)


def _case_on_team(team: Column, per_team: dict[str, Column]) -> Column:
    out = F.lit(0)
    for name, count in per_team.items():
        out = F.when(team == F.lit(name), count).otherwise(out)
    return out


def alias_count(tokens: Column, team: Column, aliases: dict[str, tuple[str, ...]]) -> Column:
    """Tokens (``space_tokens`` of the raw text) equal to one of the team's
    aliases exactly (case-sensitive, punctuation attached); repeats count."""
    per_team = {name: F.size(F.filter(tokens, _in_set(values)))
                for name, values in aliases.items() if values}
    return _case_on_team(team, per_team)


def normalise_aliases(aliases: dict[str, tuple[str, ...]]) -> dict[str, tuple[tuple[str, ...], ...]]:
    """Corrected alias phrases: split fused entries at commas, trim, lower-case,
    split into words, drop empties and repeats."""
    out: dict[str, tuple[tuple[str, ...], ...]] = {}
    for team, values in aliases.items():
        phrases = set()
        for value in values:
            for piece in value.split(","):
                words = tuple(piece.strip().lower().split())
                if words:
                    phrases.add(words)
        out[team] = tuple(sorted(phrases))
    return out


def _phrase_count(tokens: Column, words: tuple[str, ...]) -> Column:
    m = len(words)
    target = F.array(*[F.lit(w) for w in words])
    positions = F.sequence(F.lit(1), F.size(tokens) - m + 1)
    hits = F.size(F.filter(positions, lambda i: F.slice(tokens, i, m) == target))
    return F.when(F.size(tokens) >= m, hits).otherwise(F.lit(0))


def alias_count_corrected(tokens: Column, team: Column, aliases: dict[str, tuple[str, ...]]) -> Column:
    """Tokens are ``match_tokens`` of the raw text (case-folded, punctuation
    trimmed); one-word aliases count per equal token, multi-word aliases per
    position where their words run consecutively."""
    per_team = {}
    for name, phrases in normalise_aliases(aliases).items():
        singles = [p[0] for p in phrases if len(p) == 1]
        count = F.size(F.filter(tokens, _in_set(singles))) if singles else F.lit(0)
        for phrase in phrases:
            if len(phrase) > 1:
                count = count + _phrase_count(tokens, phrase)
        per_team[name] = count
    return _case_on_team(team, per_team)
