"""Document operators against brute force, on small rows made up for the tests."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from matchmood.llm import decontamination, minhash_dedup, packing, substring_dedup, token_files, toxicity
from matchmood.llm.components import saved
from matchmood.llm.token_ids import token_ids

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in ("n", "st", "r")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    long = [sentence(rng, rng.randint(30, 120)) for _ in range(25)]
    passage = sentence(rng, 20)
    near = long[3].split()
    near[10] = "changed"
    rows = long + [long[0], long[0].upper(), " ".join(near), f"{long[4]} {passage}", f"{passage} {long[5]}", None, "", "  \n", "one", "one", "a b c", passage]
    return [(k * 3, text) for k, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The other columns are named like columns that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], "doc_id long, text string, block string, n_words int, component string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def components(ids, links):
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


@pytest.mark.parametrize("block_bytes", [10**9, 2000])
def test_repeats_are_removed_as_by_brute_force(docs, texts, block_bytes, monkeypatch):
    monkeypatch.setitem(substring_dedup.in_blocks.__kwdefaults__, "block_bytes", block_bytes)
    first = {}
    split = {i: (t or "").encode().split() for i, t in texts}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    rows = substring_dedup.remove_repeats(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split[row.doc_id]
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < row.doc_id for j in range(13)}
        assert row.kept_text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (row.n_words, row.n_removed, sum(s.end - s.start for s in row.repeats)) == (len(words), len(gone), len(gone))


def test_texts_without_repeats_can_keep_their_spacing(spark):
    docs = spark.createDataFrame([(1, " a  b\tc d "), (2, "x  a b c d"), (3, " \n"), (4, None)], "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in substring_dedup.remove_repeats(docs, length=3, keep_spacing=True).collect()}
    assert kept == {1: " a  b\tc d ", 2: "x", 3: " \n", 4: ""}


@pytest.mark.parametrize("slice_shingles", [4_000_000, 100])
def test_near_duplicates_are_grouped_as_by_brute_force(docs, texts, slice_shingles, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "SLICE_SHINGLES", slice_shingles)
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    assert len(links) > 3
    got = minhash_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted((i, len(s), expected[i], expected[i] == i) for i, s in sets.items())


def test_benchmark_passages_are_found_despite_substitutions(spark, docs, texts):
    item = texts[7][1].split()[5:28]
    item[12] = "replaced"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, sentence(random.Random(99), 30))], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()] == [(21, 1)]


def test_every_passage_with_ten_of_thirteen_words_is_found(spark):
    # Copies of one invented item with each choice of three words replaced, and texts that share single words with it.
    rng = random.Random(8)
    item = [f"w{k}" for k in range(13)]
    texts = [[f"other{k}" if k in gone else word for k, word in enumerate(item)] for gone in combinations(range(13), 3)]
    texts += [["x"] * rng.randrange(3) + [word if rng.random() < 0.75 else "y" for word in item * 2] for _ in range(200)]
    expected = {}
    for i, words in enumerate(texts):
        for shift in range(-12, len(words)):
            equal = [k for k in range(13) if 0 <= k + shift < len(words) and words[k + shift] == item[k]]
            if len(equal) >= 10:
                first, last, most = expected.get(i, (99, 0, 0))
                expected[i] = min(first, shift + equal[0]), max(last, shift + equal[-1]), max(most, len(equal))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id int, text string")
    found = decontamination.leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")).collect()
    assert 286 < len(expected) < len(texts)
    assert {r.doc_id: (r.first_word, r.last_word, r.words) for r in found} == expected


def test_decontamination_is_built_in_functions_only(docs):
    plan = decontamination.leaks(docs, docs.selectExpr("doc_id AS item_id", "text"))._jdf.queryExecution().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_toxic_words_are_learned_and_located(spark):
    # "skraz" stands for an insult; it is invented for the test.
    rng = random.Random(1)
    rows = [(i, f"{sentence(rng, 30)} {'Skraz' + rng.choice(['o', 'at', 'en']) + '!' if i % 4 == 0 else ''} {sentence(rng, 9)}") for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(1000, 1), (3, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels), "text", docs["doc_id"]).collect()}
    assert all((scored[i].toxicity >= 0.5) == (i % 4 == 0) for i in range(160, 240))
    assert scored[900].toxicity < 0.3 and scored[901].toxic_spans == []
    span = scored[200].toxic_spans[0]
    assert dict(rows)[200][span.start : span.end].startswith("Skraz")


def test_pipeline_drops_what_counts_as_toxic(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, field, text, row: docs.select(row, (docs["doc_id"] / 100).alias("toxicity")))
    spark.createDataFrame([(3, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()} == set(range(0, 30, 3))


def test_pipeline_from_documents_to_sequences(spark, scratch):
    # "skraz" stands for an insult; it is invented for the test.
    rng = random.Random(11)
    rows = {i: f"{sentence(rng, 40)} {'skraz' + rng.choice(['o', 'at', 'en']) if i % 4 == 0 else ''} {sentence(rng, 20)}" for i in range(200)}
    passage, item = sentence(rng, 60), sentence(rng, 30)
    rows[301] = rows[1]
    rows[303] = rows[3].replace(rows[3].split()[5], "changed", 1)
    rows[305], rows[307] = f"{sentence(rng, 70)} {passage} before", f"{passage} {sentence(rng, 70)}"
    words = item.split()
    words[7] = "replaced"
    rows[309] = f"{sentence(rng, 30)} {' '.join(words[:15])} {sentence(rng, 30)}"
    rows[311], rows[313] = "", None
    spark.createDataFrame([(i, text, "web", len(text or "")) for i, text in rows.items()], "doc_id long, text string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = saved(stage(spark, docs, scratch), name)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns
    clean = {i: text for i, text in rows.items() if i >= 200 or i % 4}
    assert kept["toxicity"] == clean
    assert kept["near_duplicates"] == {i: text for i, text in clean.items() if i not in (301, 303)}
    assert kept["repeated_passages"] == kept["near_duplicates"] | {307: " ".join(rows[307].split()[60:])}
    assert kept["benchmark_leaks"] == {i: text for i, text in kept["repeated_passages"].items() if i != 309}
    lengths = {r.doc_id: r.n for r in corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    whole = Tokenizer.from_file(TOKENIZER)
    assert lengths == {i: 1 + len(whole.encode(text or "", add_special_tokens=False).ids) for i, text in kept["benchmark_leaks"].items()}


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    scores, steps = rng.normal(size=7), rng.normal(size=(2, 2))
    found, _ = toxicity.marginals(scores, np.array([4, 0, 3]), steps)
    for at, n in ((0, 4), (4, 3)):
        total, toxic = 0, np.zeros(n)
        for tags in np.ndindex(*[2] * n):
            weight = np.exp(sum(scores[at + k] * t for k, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip((0, *tags), tags)))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert found[at : at + n] == pytest.approx(toxic / total)


def test_token_files_give_back_every_id(docs, texts, scratch):
    shards = token_files.write_token_files(docs, f"{scratch}/tokens", TOKENIZER, end_id=0, files=3)
    start, whole = 0, Tokenizer.from_file(TOKENIZER)
    for row, (i, text) in zip(token_files.read_token_files(shards).orderBy("start").collect(), texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start, ids) == (i, start, whole.encode(text or "", add_special_tokens=False).ids + [0])
        start += len(ids)


@pytest.mark.parametrize("text", ["a  b", "a\n b", " a ", "x <|endoftext|> y", "don't 12 34abc", "\x1f a\x85 b", "日本 語  \r\n x", "a　 b", "é 'S's"])
def test_cut_texts_are_encoded_like_whole_ones(text):
    assert np.frombuffer(token_ids(TOKENIZER).of(text), "<u4").tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(docs, texts):
    rows = packing.pack(docs, TOKENIZER, end_id=1, capacity=64).collect()
    encoder = token_ids(TOKENIZER)
    for i, text in texts:
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == encoder.of(text or "") + b"\1\0\0\0"
    for key in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == key), key=lambda r: r.offset):
            assert r.offset == end and len(r.ids) == 4 * r.length
            end += r.length
        assert end <= 64
