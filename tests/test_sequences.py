"""Blocked ordered scans against a brute-force Python version."""

import datetime as dt
import random

from pyspark.sql import functions as F

from matchmood.operators.sequences import activity_sessions, last_marker


def brute_sessions(events, gap):
    out = {}
    by_key = {}
    for key, ts in events:
        by_key.setdefault(key, []).append(ts)
    for key, times in by_key.items():
        times.sort()
        start = prev = None
        count = 0
        for t in times:
            if prev is None or (t - prev).total_seconds() >= gap:
                if start is not None:
                    out[(key, start)] = (prev + dt.timedelta(seconds=gap), count)
                start, count = t, 0
            count += 1
            prev = t
        out[(key, start)] = (prev + dt.timedelta(seconds=gap), count)
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 14)
    events = []
    # one hot key posting every few seconds for hours (spans many blocks), plus sparse keys
    t = 0
    for _ in range(3000):
        t += rng.choice([1, 2, 5, 30, 599, 600, 601, 1200])
        events.append((1, base + dt.timedelta(seconds=t)))
    for key in range(2, 40):
        for _ in range(rng.randint(1, 12)):
            events.append((key, base + dt.timedelta(seconds=rng.randint(0, 20000))))
    # a made-up author without an id, whose three posts belong together
    events += [(None, base + dt.timedelta(minutes=m)) for m in (8, 13, 20)]
    events.append((2, events[-4][1]))  # exact repeat of an instant
    df = spark.createDataFrame(events, "k bigint, ts timestamp")
    got = {(r.k, r.session_start): (r.session_end, r.events)
           for r in activity_sessions(df, "k", "ts", 600).collect()}
    assert got == brute_sessions(events, 600)


def test_last_marker_carries_across_blocks(spark):
    rows = [("f", i, i if i in (1, 5, 90) else None) for i in range(1, 120)]
    df = spark.createDataFrame(rows, "file string, n int, marker int").withColumn("b", F.floor(F.col("n") / 8))
    got = {r.n: r.m for r in last_marker(df, ["file"], "n", "b", "marker", "m").collect()}
    assert got == {i: (1 if i < 5 else 5 if i < 90 else 90) for i in range(1, 120)}
