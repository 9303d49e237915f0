"""Phrases, mixes and shared openings against brute force, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchmood.llm import mixing, phrases, prefix_tree

DOCS = "doc_id long, text string, lang string, source string, n int, shard int"  # some named like columns that the operators use


def brute_force_phrases(rows, least, top, covered):
    counts, words_of = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {k: n for k, n in counts.items() if n >= least}
    around = Counter()
    for (lang, *words), n in often.items():
        for m in range(2, len(words)):
            for i in range(len(words) - m + 1):
                around[lang, *words[i : i + m]] = max(around[lang, *words[i : i + m]], n)
    found = defaultdict(list)
    for (lang, *words), a in often.items():
        if len(words) > 1 and 100 * around[lang, *words] < covered * a:
            parts = [(k, often[lang, *words[:k]], often[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, x, y in parts)
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, i + 1, text.decode(), -a, x, y, words_of[lang], -score) for lang, ranked in found.items()
                  for i, (score, a, text, x, y) in enumerate(sorted(ranked)[:top]))


@pytest.mark.parametrize("chunk_bytes, shard_bytes", [(10**9, 10**9), (700, 900)])
def test_phrases_as_by_brute_force(spark, monkeypatch, chunk_bytes, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(3)
    words = ["of", "the", "New", "york", "city", "é", "a b", "x\x00y", "ZZ"]
    texts = [" ".join(rng.choices(words, [9, 9, 3, 3, 3, 2, 1, 1, 1], k=rng.randint(0, 60))) + rng.choice(["", ". New York city hall", "\tnew york\n city", "!?"]) for _ in range(150)]
    rows = [(text, rng.choice(["en", "en", "de", None, "a b"])) for text in texts] + [(None, "en"), ("", None), (" .,. ", "fr"), (texts[0], "en"), (texts[0], "en"), ("to and fro " * 3000, "en")]
    docs = spark.createDataFrame([(k, text, lang, "s", 1, 2) for k, (text, lang) in enumerate(rows)], DOCS).repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=5, top=20).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == brute_force_phrases(rows, 5, 20, 80) and len(got) > 40


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None, None, None, None, None)], DOCS)).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 20, 31])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    pairs = np.unique(rng.integers(0, 1 << (2 * bits), 3000, dtype=np.uint64))
    counts = rng.choice([1, 2, 254, 255, 256, 10**12], len(pairs))
    values = phrases.permute(pairs, bits)
    assert len(set(values.tolist())) == len(pairs) and (phrases.restore(values, bits) == pairs).all()
    order = np.argsort(values)
    got, n = phrases.from_filter(phrases.to_filter(values[order], counts[order], 2 * bits), 2 * bits)
    assert (got == values[order]).all() and (n == counts[order]).all()


def test_filters_hold_long_runs():
    values = np.arange(1000, dtype=np.uint64)  # all in the first run
    got, n = phrases.from_filter(phrases.to_filter(values, np.ones(1000, np.int64), 40), 40)
    assert (got == values).all() and (n == 1).all()


@pytest.mark.parametrize("group", [10**6, 7])
def test_sources_give_their_share(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP_DOCUMENTS", group)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rng = random.Random(1)
    rows = [(k, "word " * rng.randint(0, 50), None, source, 1, 2) for k, source in enumerate(["a"] * 100 + ["b"] * 5 + ["c"] * 60 + [None] * 20)]
    rows += [(500, None, None, "a", 1, 2), (501, "w " * 9000, None, "c", 1, 2), (None, "no id", None, "b", 1, 2), (None, "no id", None, "b", 1, 2), (900, "left out", None, "z", 1, 2)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"a": 1, "b": 3, "c": 2, None: 1}
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mixing.mix(docs.repartition(4), given).collect()
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len((row[1] or "").split())
    target, full = {}, set()
    while True:  # share what is left by weight, and stop sources that have enough
        left = sum(n for s, n in sizes.items() if s != "z") - sum(3 * sizes[s] for s in full)
        share = left / sum(w for s, w in weights.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else share * w for s, w in weights.items()}
        more = {s for s in weights if target[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    assert full and len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target.get(r.source, 0)) and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - n) <= 1 for s, n in target.items()) and taken["z"] == 0
    assert sorted(map(str, mixing.mix(docs.repartition(2), given).collect())) == sorted(map(str, got))


def test_each_text_keeps_its_chance():
    rng, sizes, times = np.random.default_rng(0), np.array([3.0, 50, 8, 1, 20, 7]), np.zeros(6)
    for _ in range(4000):
        chances = np.full(6, 0.3)
        open_at = mixing.round_chances(sizes, chances, rng.random(6))
        assert (sizes @ chances) == pytest.approx(0.3 * sizes.sum()) and sum((chances > 0) & (chances < 1)) == (open_at is not None)
        times += chances
    assert np.abs(times / 4000 - 0.3).max() < 0.03


def test_no_texts_make_no_mix(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS), spark.createDataFrame([], "source string, weight int")).count() == 0


def openings(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, below = defaultdict(list), {}
    for node in sorted(members, key=len, reverse=True):
        leaves, spared = (sum(below[c][k] for c in children[node]) for k in (0, 1))
        below[node] = leaves or 1, spared + (len(members[node]) - 1) * (len(node[-1][1].encode().split()) if node else 0)
        if node:
            children[node[:-1]].append(node)
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), *below[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items())


@pytest.mark.parametrize("stretch_turns", [10**6, 20])
def test_openings_as_by_brute_force(spark, stretch_turns):
    rng = random.Random(2)  # made-up turns
    said = [("user", "hi there"), ("user", "hi"), ("", "hi"), ("user", ""), ("assistant", "one\ttwo  three four")]
    conversations = [(k, tuple(rng.choices(said, [9, 3, 1, 1, 3], k=rng.randint(0, 6)))) for k in range(120)]
    conversations += [(k, (said[0],) * 4) for k in range(200, 290)] + [(300, (said[1],) * 70), (300, (said[1],) * 70), (301, (said[1],) * 69)]
    given = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role: string, text: string>>").repartition(3)
    got = sorted(tuple(-1 if x is None else x for x in r) for r in prefix_tree.prefix_nodes(given, stretch_turns).collect())
    assert got == openings(conversations)


def test_turns_are_put_in_order_and_odd_rows_count(spark):
    rows = [(1, 2, "b", "two"), (1, None, None, "first"), (1, 2, "a", None), (None, 1, "a", "x"), (2, 1, "a", "x")]
    turns = prefix_tree.in_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {1: [("", "first"), ("a", ""), ("b", "two")], None: [("a", "x")], 2: [("a", "x")]}
    got = {(r.depth, r.conv_id): r for r in prefix_tree.prefix_nodes(turns).collect()}
    assert got[0, 1].n_convs == 3 and got[1, 2].n_convs == 2 and got[1, 2].ends_sha256 == hashlib.sha256(b"2").hexdigest()
    assert prefix_tree.prefix_nodes(turns.limit(0)).count() == 0
