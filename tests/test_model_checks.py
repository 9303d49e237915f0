"""Cross-validation, drift, learned word lists and erasure against plain Python, on small made-up rows and on the given tables."""

import datetime as dt
import gzip
import math
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchmood.operators import model_checks
from matchmood.operators.bayes import CORPUS_LABELS, word_tf
from matchmood.plans import match_jobs, model_jobs, sink_jobs
from matchmood.schemas import RECORD_COLUMNS
from matchmood.sinks import archive as archive_sink
from matchmood.sinks import documents as docs
from matchmood.sinks import erasure
from matchmood.sources.reference import load_lexicon
from matchmood.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cross_validation_as_by_training_each_fold_apart(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = word_tf(read_table(spark, tables, "corpus_lines").where(F.col("corpus").isin(*CORPUS_LABELS))).collect()
    examples = []
    for r in lines:
        units = r.text.encode("utf-16-le")
        chars = Counter(int.from_bytes(units[i : i + 2], "little") % 900 for i in range(0, len(units), 2))
        examples.append((zlib.crc32(r.text.encode()) % 5, CORPUS_LABELS[r.corpus], {"characters": chars, "words": {b: n for b, n in enumerate(r.word_tf) if n}}))
    expected = {}
    for features in ("characters", "words"):
        for fold in range(5):
            own, rest = [e for e in examples if e[0] == fold], [e for e in examples if e[0] != fold]
            priors = [math.log((sum(e[1] == c for e in rest) + 1) / (len(rest) + 3)) for c in range(3)]
            counts = [Counter() for _ in range(3)]
            for _, label, terms in rest:
                counts[label].update(terms[features])
            theta = [[math.log((n[b] + 1) / (n.total() + 900)) for b in range(900)] for n in counts]
            right = 0
            for _, label, terms in own:
                scores = [priors[c] + sum(n * theta[c][b] for b, n in terms[features].items()) for c in range(3)]
                right += scores.index(max(scores)) == label
            if own:
                expected[features, fold] = len(own), right
    got = model_jobs.cross_validate_sentiment_models(spark, tables).collect()
    assert {(r.features, r.fold): (r.examples, r.correct) for r in got} == expected
    right = {f: sum(n for (g, _), (_, n) in expected.items() if f == g) for f in ("characters", "words")}
    assert all(r.chosen == (r.features == ("characters" if right["characters"] >= right["words"] else "words")) for r in got)
    assert all(r.accuracy == pytest.approx(r.correct / r.examples) for r in got)


def test_drift_of_hours_worked_by_hand(spark):
    corpus = spark.createDataFrame([(1, "pos.txt", 1, "aabb")], "line_id long, corpus string, line_no int, text string")
    posts = [("2026-03-14 01:10:00", "ab", 0), ("2026-03-14 01:50:00", "ba", 2), ("2026-03-14 02:00:00", "cc", 1), ("2026-03-14 03:00:00", None, 1), ("2026-03-14 04:00:00", "a", 1)]
    scored = spark.createDataFrame(posts, "created_at string, text string, nb_class int").withColumn("created_at", F.to_timestamp("created_at"))
    got = [tuple(r)[1:] for r in model_checks.drift_by_hour(scored, corpus).orderBy("hour").collect()]
    same, apart, half = got[0], got[1], got[3]
    assert same[:4] == (2, 0.5, 0, 0.5) and same[4] == pytest.approx(0)
    assert apart[:4] == (1, 0, 1, 0) and apart[4] == pytest.approx(math.log(2)) and got[2][4] is None
    assert half[4] == pytest.approx((math.log(1 / 0.75) + 0.5 * math.log(0.5 / 0.75) + 0.5 * math.log(2)) / 2)


def test_learned_words_serve_as_a_lexicon(spark, data_root, scratch):
    words = model_jobs.write_learned_lexicon(spark, f"{data_root}/sf0.01", scratch).collect()
    lexicon = load_lexicon(read_table(spark, scratch, "lexicon"))
    assert set(lexicon.positive) == {r.word for r in words if r.list == "positive"} and lexicon.positive
    assert set(lexicon.negative) == {r.word for r in words if r.list == "negative"} and not lexicon.stop


def test_rescored_archive_keeps_all_other_fields(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    labels = {(r.file, r.line_no): r for r in model_jobs.rescored_archive(spark, tables, f"{scratch}/new").collect()}
    old = {(r.file, r.line_no): r.asDict() for r in sink_jobs.restore_archive(spark, tables).collect()}
    new = {(r.file, r.line_no): r.asDict() for r in spark.read.parquet(f"{scratch}/new").collect()}
    assert new.keys() == old.keys() == labels.keys()
    for key, row in new.items():
        assert row["SentimentAnalyzed"] == labels[key].label and str(old[key] | {"SentimentAnalyzed": labels[key].label}) == str(row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deleted_posts_are_erased_from_all_stores(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    deleted = {r.id for r in sink_jobs.deleted_posts(spark, tables).collect()}
    expected = Counter()
    for r in match_jobs.enrich_match_posts(spark, tables).select("match", "TweetID").collect():
        expected[r.match, r.TweetID in deleted] += 1
    got = sink_jobs.erase_deleted_posts(spark, tables).collect()
    matches = {m for m, _ in expected}
    assert sorted(tuple(r) for r in got) == sorted((s, m, expected[m, False], expected[m, True]) for s in ("archive", "index", "table") for m in matches)


def test_erasure_rewrites_only_folders_that_hold_the_post(spark, data_root, scratch):
    tables, root = f"{data_root}/sf0.001", f"{scratch}/archive"
    rows = sink_jobs.write_archive(spark, tables, root).collect()
    stamps = lambda: {f"{d}/{f}" for d, _, names in os.walk(root) for f in names if f.startswith("part-")}
    before, victim = stamps(), rows[0]
    for _ in range(2):  # a second run changes nothing
        erasure.erase(spark, "archive", root, spark.createDataFrame([(victim.TweetID,), (-5,)], "id long"))
        left = sink_jobs.read_written_archive(spark, root).collect()
        assert sorted(r.record for r in left) == sorted(r.record for r in rows if r.TweetID != victim.TweetID)
    touched = {f"match={r.match}/" for r in rows if r.TweetID == victim.TweetID}
    assert {f for f in before if not any(t in f for t in touched)} <= stamps()
    text = "".join(open(f, encoding="utf-8").read() for f in stamps() if "_staged" not in f)
    assert f"TweetID -> {victim.TweetID}," not in text


@pytest.mark.parametrize("kind", ["index", "archive"])
def test_erasure_keeps_text_stores_compressed(spark, scratch, kind):
    made_up = {name: "1" for name in RECORD_COLUMNS} | {"match": "a", "StatusCreatedAt": "2026-03-14T06:17:26.000+0000", "Tweet": "two\nlines"}
    records = spark.createDataFrame([made_up | {"TweetID": str(k)} for k in range(101, 105)]).withColumns(
        {"TweetID": F.col("TweetID").cast("bigint"), "UserFollowersRatio": F.lit(0.5), "created_at": docs.record_created_at(F.col("StatusCreatedAt"))})
    if kind == "index":
        docs.backfill_documents(spark, records, scratch, dt.datetime(2026, 3, 14), dt.datetime(2026, 3, 15), compression="gzip")
    else:
        archive_sink.write_archive(archive_sink.archive_records(records), scratch, "gzip")
    erasure.erase(spark, kind, scratch, spark.createDataFrame([(102,)], "id long"), "gzip")
    names = [f"{folder}/{name}" for folder, _, found in os.walk(scratch) for name in found if name.startswith("part-")]
    text = "".join(gzip.open(name, "rt", encoding="utf-8").read() for name in names)
    assert [k for k in range(101, 105) if str(k) in text] == [101, 103, 104]
    assert erasure.records_per_match(spark, kind, scratch).collect() == [("a", 3)]
