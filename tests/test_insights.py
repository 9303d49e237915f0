"""Influence, themes, training texts and key moments against plain Python, on small made-up rows and on the given tables."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchmood.operators.audience import influence
from matchmood.operators.posts import distinct_posts
from matchmood.operators.themes import find_themes, word_uses
from matchmood.plans import insight_jobs
from matchmood.sources.tables import read_table


def influence_by_steps(posts):
    """Account -> (influence, endorsing accounts), by following the definition until nothing changes."""
    out, accounts = defaultdict(set), set()
    for name, text in posts:
        if name:
            named = {m.lower() for m in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or "")}
            accounts |= {name.lower(), *named}
            out[name.lower()] |= named - {name.lower()}
    n = len(accounts)
    held = dict.fromkeys(accounts, 1 / n) if n else {}
    for _ in range(300 if n else 0):
        idle = sum(held[a] for a in accounts if not out[a])
        new = dict.fromkeys(accounts, 0.15 / n + 0.85 * idle / n)
        for a in accounts:
            for b in out[a]:
                new[b] += 0.85 * held[a] / len(out[a])
        held = new
    return {a: (held[a], sum(a in named for named in out.values())) for a in accounts}


# Made-up posts: a circle, someone who names only themselves, repeats, and names in other cases.
CIRCLE = [("Ann", "hi @bob and @BOB"), ("bob", "RT @cy: x@dan @@eve"), ("cy", "@ann @bob"), ("dan", "@dan"), ("dan", None), ("", "@ann"), (None, "@cy"), ("fay", "@bob")]


@pytest.mark.parametrize("posts", [CIRCLE, [("a", None)], []])
def test_influence_as_defined(spark, posts):
    df = spark.createDataFrame([(i, t, (n,)) for i, (n, t) in enumerate(posts)], "id long, text string, user struct<screen_name:string>")
    got = {r.account: (r.influence, r.mentioned_by) for r in influence(spark, df).collect()}
    expected = influence_by_steps(posts)
    assert got.keys() == expected.keys()
    for account, (value, endorsed_by) in expected.items():
        assert got[account] == (pytest.approx(value, abs=1e-8), endorsed_by)


def test_themes_hold_the_posts_whose_words_fit_them(spark, data_root):
    posts = distinct_posts(read_table(spark, f"{data_root}/sf0.001", "posts"), ["text"])
    themes, described = find_themes(spark, posts)
    theme = dict(themes.collect())
    words = {r.id: r.words for r in posts.select("id", F.expr("transform(regexp_extract_all(coalesce(text, ''), '(?<!\\\\S)[^\\\\s\\\\p{L}\\\\p{Nd}_#@]*([\\\\p{L}\\\\p{Nd}_#@](?:\\\\S*[\\\\p{L}\\\\p{Nd}_#@])?)', 1), t -> lower(t))").alias("words")).collect()}
    words = {i: kept for i, ws in words.items() if (kept := [w for w in ws if "://" not in w])}
    assert theme.keys() == words.keys()
    sizes, uses = Counter(theme.values()), defaultdict(Counter)
    for i, ws in words.items():
        uses[theme[i]].update(ws)
    distinct = len({w for ws in words.values() for w in ws})
    fit = lambda t, ws: math.log(sizes[t] / len(theme)) + sum(math.log((uses[t][w] + 1) / (uses[t].total() + distinct)) for w in ws)
    misplaced = sum(max(sizes, key=lambda t: fit(t, ws)) != theme[i] for i, ws in words.items())
    assert misplaced <= 0.02 * len(theme) and 3 <= len(sizes) <= 20 and min(sizes.values()) >= 0.01 * len(theme)
    assert {r.theme: r.posts for r in described.collect()} == sizes


def test_scoring_posts_leaves_their_words_in_place(spark):
    words = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b"])], "id long, words array<string>")
    uses = word_uses(words).persist()
    assert sorted(map(tuple, uses.collect())) == [(1, "a", 2), (1, "b", 1), (2, "b", 1)]
    scored = uses.join(F.broadcast(uses.groupBy("word").count()), "word").groupBy("id").agg(F.sum("count"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    uses.unpersist()
    assert "hashpartitioning(id" not in plan.split("InMemoryRelation")[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_files_hold_the_labelled_texts(spark, data_root, scratch, folder):
    rows = insight_jobs.write_emoji_corpus(spark, f"{data_root}/{folder}", scratch).collect()
    for label, name in enumerate(["neg.txt", "neutral.txt", "pos.txt"]):
        assert Counter(r.value for r in spark.read.text(f"{scratch}/{name}").collect()) == Counter(r.text for r in rows if r.label == label)
