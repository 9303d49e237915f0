"""Keyword tracking: which matches a post is about.

A post matches a match when one of its normalised tokens equals a tracked
keyword and it was created during the match.  Keywords are folded into a
literal map ``term -> match ids``, so matching costs one hash lookup per token
and needs no join; the output keeps the post's partitioning by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmood.functions.text import match_tokens
from matchmood.sources.reference import Match


def keyword_terms(matches: tuple[Match, ...]) -> dict[str, list[int]]:
    """Normalised token -> match ids.  '#k' and '@k' match themselves; a bare
    keyword k also matches '#k' and '@k'.  Case and repeats do not matter."""
    terms: dict[str, set[int]] = {}
    for m in matches:
        for raw in m.keywords:
            kw = (raw or "").strip().lower()
            if not kw:
                continue
            forms = [kw] if kw[0] in "#@" else [kw, "#" + kw, "@" + kw]
            for form in forms:
                terms.setdefault(form, set()).add(m.match_id)
    return {t: sorted(ids) for t, ids in sorted(terms.items())}


def _literal_map(mapping: dict, value) -> Column:
    pairs = []
    for key, item in mapping.items():
        pairs += [F.lit(key), value(item)]
    return F.create_map(*pairs)


def matched_match_ids(tokens: Column, created_at: Column, matches: tuple[Match, ...]) -> Column:
    """``array<bigint>`` of matches whose keywords hit ``tokens`` during the match."""
    terms = keyword_terms(matches)
    if not terms:
        return F.array().cast("array<bigint>")
    term_map = _literal_map(terms, lambda ids: F.array(*[F.lit(i).cast("bigint") for i in ids]))
    starts = _literal_map({m.match_id: m.starts_at for m in matches}, F.lit)
    ends = _literal_map({m.match_id: m.ends_at for m in matches}, F.lit)
    # A hashed IN set drops ordinary tokens before the (linear) map lookup.
    hits = F.filter(tokens, lambda t: t.isin(*terms))
    ids = F.array_distinct(F.flatten(F.transform(hits, lambda t: F.element_at(term_map, t))))
    return F.filter(ids, lambda m: (created_at >= F.element_at(starts, m))
                    & (created_at < F.element_at(ends, m)))


def match_lookup(matches: tuple[Match, ...], attr: str) -> Column:
    """Literal map match_id -> team1 / team2 / name."""
    return _literal_map({m.match_id: getattr(m, attr) for m in matches}, F.lit)


MATCH_IDS = "match_ids"


def with_match_ids(posts: DataFrame, matches: tuple[Match, ...], text_col: str = "text",
                   created_col: str = "created_at") -> DataFrame:
    """Add ``match_ids``: the matches a post row is about (may be empty)."""
    return posts.withColumn(MATCH_IDS, matched_match_ids(match_tokens(F.col(text_col)), F.col(created_col), matches))


def matched_posts(posts: DataFrame, matches: tuple[Match, ...], columns: list[str]) -> DataFrame:
    """One row per post id whose latest delivery matches, with ``columns`` and ``match_ids``.

    A post's fields come from its latest delivery.  Rather than shuffling every
    wide delivery to find it, two shuffles split the work: every delivery
    sends only ``(id, received_at)`` to find each post's latest arrival (a hash
    aggregate with map-side combine), while the keyword filter runs on each
    delivery right after the scan and only matching deliveries travel with
    their text.  A join keeps matching deliveries that are their post's
    latest; copies equal in id and received_at are identical, so dropping
    duplicates by id (already the join's partitioning) leaves one row.
    """
    cols = list(dict.fromkeys(["created_at", "text"] + [c for c in columns if c != "id"]))
    ids = matched_match_ids(match_tokens(F.col("text")), F.col("created_at"), matches)
    # Exploding a one-element array that is empty when nothing matched filters
    # rows while computing the match ids once (a filter on a projected column
    # would be pushed below the projection and evaluate them twice).
    tagged = posts.select("id", "received_at", *cols,
                          F.explode(F.filter(F.array(ids), lambda a: F.size(a) > 0)).alias(MATCH_IDS))
    latest = posts.groupBy(F.col("id").alias("latest_id")).agg(F.max("received_at").alias("latest_at"))
    # Joining on the id alone keeps both sides partitioned by id, so the join
    # and the duplicate drop below reuse the aggregate's shuffle.  No delivery
    # arrives after its post's latest, so ">=" selects the latest ones.
    on = (F.col("id") == F.col("latest_id")) & (F.col("received_at") >= F.col("latest_at"))
    # An inner join (one latest row per id) stays above the keyword filter; a
    # semi-join would be moved below it and carry every delivery.
    kept = tagged.join(latest, on, "inner").dropDuplicates(["id"])
    return kept.select("id", *cols, MATCH_IDS)


def explode_match_ids(posts: DataFrame, matches: tuple[Match, ...]) -> DataFrame:
    """One row per (post, match id in ``match_ids``) with match_id, team1, team2 and match name."""
    out = posts.withColumn("match_id", F.explode(MATCH_IDS)).drop(MATCH_IDS)
    if not matches:
        return (out.withColumn("team1", F.lit(None).cast("string"))
                .withColumn("team2", F.lit(None).cast("string")).withColumn("match", F.lit(None).cast("string")))
    return (out.withColumn("team1", F.element_at(match_lookup(matches, "team1"), F.col("match_id")))
            .withColumn("team2", F.element_at(match_lookup(matches, "team2"), F.col("match_id")))
            .withColumn("match", F.element_at(match_lookup(matches, "name"), F.col("match_id"))))


def explode_matches(posts: DataFrame, matches: tuple[Match, ...], text_col: str = "text",
                    created_col: str = "created_at") -> DataFrame:
    """One row per (post, matched match) with match_id, team1, team2 and match name."""
    return explode_match_ids(with_match_ids(posts, matches, text_col, created_col), matches)
