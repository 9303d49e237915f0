"""Truth tables and examples of the per-post rules, original and corrected."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchmood.functions.labels import ENSEMBLE_NAMES, ensemble_label, fold_five_to_three, integer_mean, support_rule
from matchmood.functions.profile import (
    client_category, created_at_text, follower_ratio, language_name, retweet_flag, text_default,
)
from matchmood.functions.text import clean_letters, match_tokens, sentence_tokens, utf16_buckets
from matchmood.operators.keywords import matched_match_ids
from matchmood.operators.posts import unit_counts
from matchmood.operators.support import alias_count, alias_count_corrected
from matchmood.functions.text import space_tokens
from matchmood.plans import post_jobs
from matchmood.sources.reference import Match

OMICRON_IOS = "iΟS"


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_ensemble_table(spark):
    rows = [(nb, sc) for nb in range(3) for sc in range(3)]
    df = spark.createDataFrame(rows, "nb int, sc int").select("nb", "sc", ensemble_label(F.col("nb"), F.col("sc")).alias("l"))
    got = {(r.nb, r.sc): r.l for r in df.collect()}
    assert got == {(nb, sc): ENSEMBLE_NAMES[nb + sc] for nb, sc in rows}
    assert got[(0, 2)] == got[(2, 0)] == got[(1, 1)] == "Neutral"


SUPPORT_CASES = [
    # label, margin, original, corrected
    ("Neutral", 2, "Neutral", "Neutral"),
    ("Neutral", -2, "Neutral", "Neutral"),
    ("MildlyPositive", 1, "t1", "t1"),
    ("MildlyPositive", -1, "t2", "t2"),
    ("MildlyNegative", 1, "t2", "t2"),
    ("MildlyNegative", -1, "t1", "t1"),
    ("ExtremeNegative", 3, "t2", "t2"),
    ("ExtremeNegative", -3, "t1", "t1"),
    ("ExtremePositive", 1, "t2", "t1"),
    ("ExtremePositive", -1, "t1", "t2"),
    ("ExtremePositive", 0, "Neutral", "Neutral"),
    ("MildlyPositive", 0, "Neutral", "Neutral"),
    ("MildlyNegative", 0, "Neutral", "Neutral"),
]


@pytest.mark.parametrize("corrected", [False, True])
def test_support_table(spark, corrected):
    df = spark.createDataFrame([(c[0], c[1]) for c in SUPPORT_CASES], "label string, margin int")
    out = df.select(support_rule(F.col("label"), F.col("margin"), F.lit("t1"), F.lit("t2"), corrected).alias("s"))
    expected = [c[3] if corrected else c[2] for c in SUPPORT_CASES]
    assert [r.s for r in out.collect()] == expected


def test_fold_and_integer_mean(spark):
    df = spark.createDataFrame([([2, 3],), ([1, 2],), ([],), ([4, 4, 3],), ([0],)], "s array<int>")
    got = df.select(integer_mean(F.col("s")).alias("m")).withColumn("c", fold_five_to_three(F.col("m"))).collect()
    assert [(r.m, r.c) for r in got] == [(2, 1), (1, 0), (2, 1), (3, 2), (0, 0)]


@pytest.mark.parametrize("text,original,corrected", [
    ("RT @a: hi", "Yes", "Yes"), ("RTX news", "Yes", "No"), (" RT @a", "No", "No"),
    ("rt @a", "No", "No"), (None, "No", "No"), ("", "No", "No"),
])
def test_retweet_flag(spark, text, original, corrected):
    assert one(spark, retweet_flag, text) == original
    assert one(spark, lambda c: retweet_flag(c, corrected=True), text) == corrected


@pytest.mark.parametrize("source,original,corrected", [
    ('<a href="x" rel="nofollow">Chirp for iPhone</a>', "iPhone", "iPhone"),
    ("Mobile Web iPad", "Web", "Web"),
    ("Chirp for iOS", "Others", "iOS"),
    (f"Chirp for {OMICRON_IOS}", OMICRON_IOS, "iOS"),
    ("Chirp Web for iOS", "Web", "Web"),
    ("Windows Phone app", "WindowsPhone", "WindowsPhone"),
    ("Instagram Web", "Instagram", "Instagram"),
    ("android", "Others", "Others"),
    (None, "Others", "Others"),
    ("", "Others", "Others"),
])
def test_client_category(spark, source, original, corrected):
    assert one(spark, client_category, source) == original
    assert one(spark, lambda c: client_category(c, corrected=True), source) == corrected


@pytest.mark.parametrize("code,original,corrected", [
    ("en", "English", "English"), ("en-gb", "Others", "English"), ("en-GB", "Others", "English"),
    ("EN", "Others", "English"), ("te", "Telegu", "Telugu"), ("Web", "Web", "Others"),
    ("und", "Others", "Others"), ("", "Others", "Others"), (None, "Others", "Others"),
    (" hi ", "Others", "Hindi"), ("zh_TW", "Others", "Chinese"),
])
def test_language_name(spark, code, original, corrected):
    assert one(spark, language_name, code) == original
    assert one(spark, lambda c: language_name(c, corrected=True), code) == corrected


def test_follower_ratio(spark):
    rows = [(5, 20), (1, 0), (0, 0), (None, 3), (3, None), (1, 3)]
    df = spark.createDataFrame(rows, "fo int, fr int")
    got = [r.r for r in df.select(follower_ratio(F.col("fo"), F.col("fr")).alias("r")).collect()]
    assert got[0] == 0.25 and got[1] == float("inf") and got[2] != got[2]
    assert got[3] is None and got[4] is None
    assert abs(got[5] - 0.33333334) < 1e-7
    fixed = [r.r for r in df.select(follower_ratio(F.col("fo"), F.col("fr"), corrected=True).alias("r")).collect()]
    assert fixed[:5] == [0.25, None, None, None, None]
    assert df.select(follower_ratio(F.col("fo"), F.col("fr")).alias("r")).schema["r"].dataType.typeName() == "float"


def test_created_at_text_truncates_millis(spark):
    ts = dt.datetime(2016, 3, 6, 18, 26, 49, 999999)
    assert one(spark, created_at_text, ts, "v timestamp") == "2016-03-06T18:26:49.999+0000"
    assert one(spark, created_at_text, dt.datetime(2016, 3, 6, 18, 26, 49), "v timestamp") == "2016-03-06T18:26:49.000+0000"


def test_text_default(spark):
    assert one(spark, text_default, None) == "N.A."
    assert one(spark, text_default, "") == ""


def test_char_buckets_example(spark):
    buckets = one(spark, utf16_buckets, "aह\U0001F60D")
    assert sorted(buckets) == sorted([97, 561, 457, 145])
    assert one(spark, utf16_buckets, None) == []


def test_clean_letters(spark):
    assert one(spark, clean_letters, "RT @a_1: Hi!") == "RT a Hi"
    assert one(spark, clean_letters, "x\tyéz https://t.example/Ab1") == "x\tyz httpstexampleAb"
    assert one(spark, clean_letters, None) == ""


def test_sentences_original_and_corrected(spark):
    orig = one(spark, lambda c: sentence_tokens(c), "Good game. Bad end!")
    assert orig == [["Good", "game", "Bad", "end"]]
    fixed = one(spark, lambda c: sentence_tokens(c, split_first=True), "Good game. Bad end!")
    assert fixed == [["Good", "game"], ["Bad", "end"]]
    assert one(spark, lambda c: sentence_tokens(c), "!!! 123") == []


def test_alias_counts(spark):
    aliases = {"lions": ("lions",), "hawks": ("Hawks", "hawk eye, HWK")}
    text = "lions lions Lions lions!"
    df = spark.createDataFrame([(text, "lions")], "t string, team string")
    exact = df.select(alias_count(space_tokens(F.col("t")), F.col("team"), aliases).alias("n")).first().n
    folded = df.select(alias_count_corrected(match_tokens(F.col("t")), F.col("team"), aliases).alias("n")).first().n
    assert (exact, folded) == (2, 4)
    df2 = spark.createDataFrame([("the Hawk Eye and hwk, hawks", "hawks")], "t string, team string")
    assert df2.select(alias_count(space_tokens(F.col("t")), F.col("team"), aliases).alias("n")).first().n == 0
    assert df2.select(alias_count_corrected(match_tokens(F.col("t")), F.col("team"), aliases).alias("n")).first().n == 3


def test_keyword_laws(spark):
    start, end = dt.datetime(2026, 3, 14, 6), dt.datetime(2026, 3, 14, 10)
    matches = (Match(1, "lions", "hawks", ("#Cup", "lions", "LIONS", "@Ref"), start, end),
               Match(2, "sharks", "comets", ("sharks",), start, end))
    inside = dt.datetime(2026, 3, 14, 7)
    rows = [("go #Cup!", inside), ("#CupFinal", inside), ("cup", inside), ("Go LIONS!!", inside),
            ("#lions @lions", inside), ("lions", end), ("(sharks) and lions", inside), (None, inside), ("@ref!", inside)]
    df = spark.createDataFrame(rows, "t string, ts timestamp")
    got = [sorted(r.m) for r in df.select(matched_match_ids(match_tokens(F.col("t")), F.col("ts"), matches).alias("m")).collect()]
    assert got == [[1], [], [], [1], [1], [], [1, 2], [], [1]]


def test_units_are_counted_text_by_text(spark, data_root):
    posts = spark.createDataFrame([(1, "a\u0939\U0001F60D"), (2, None), (3, ""), (4, "aba")], "id bigint, text string")
    assert {tuple(r) for r in unit_counts(posts, 900).collect()} == {(1, 97, 1), (1, 561, 1), (1, 457, 1), (1, 145, 1), (4, 97, 2), (4, 98, 1)}
    plan = post_jobs.char_bucket_counts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "explode" not in plan  # posts are collapsed, characters never become rows
