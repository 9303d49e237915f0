"""Backfills replace only their range; the analyst table replaces its partitions."""

import datetime as dt

from pyspark.sql import functions as F

from matchmood.plans import sink_jobs
from matchmood.plans.context import JobContext
from matchmood.sinks import documents as docs


def stored(spark, path):
    return sorted((r.match, r.TweetID) for r in docs.read_index(spark, path).collect())


def test_backfill_reruns_leave_one_copy_and_keep_other_ranges(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    ctx = JobContext(spark, tables)
    records = ctx.records().cache()
    times = sorted(r.created_at for r in records.select("created_at").distinct().collect())
    # a cut inside an hour, on a whole millisecond
    cut = times[len(times) // 2].replace(microsecond=(times[len(times) // 2].microsecond // 1000) * 1000)
    start, end = sink_jobs.match_day(ctx.refs.matches)
    out = f"{scratch}/index"
    docs.backfill_documents(spark, records, out, start, cut)
    first_half = stored(spark, out)
    docs.backfill_documents(spark, records, out, cut, end)
    everything = stored(spark, out)
    docs.backfill_documents(spark, records, out, start, cut)  # rerun of the first range
    assert stored(spark, out) == everything
    expected = sorted((r.match, r.TweetID) for r in records.select("match", "TweetID").collect())
    assert everything == expected and len(set(everything)) == len(everything)
    assert first_half == sorted((r.match, r.TweetID) for r in
                                records.where(F.col("created_at") < F.lit(cut)).select("match", "TweetID").collect())
    got = docs.read_documents_in_range(spark, out, cut, end).count()
    assert got == records.where(F.col("created_at") >= F.lit(cut)).count()
    some = F.xxhash64("TweetID") % 3 == 0
    docs.backfill_documents(spark, records.where(some), out, start, cut)  # fewer documents than before: the others go
    expected = records.where(some | (F.col("created_at") >= F.lit(cut)))
    assert stored(spark, out) == sorted((r.match, r.TweetID) for r in expected.select("match", "TweetID").collect())
    docs.backfill_documents(spark, records.limit(0), out, start, end)
    assert stored(spark, out) == []
    records.unpersist()


def test_posts_by_match_table_rerun_adds_no_copies(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    path = f"{scratch}/table"
    first = sink_jobs.write_posts_by_match(spark, tables, path).count()
    again = sink_jobs.write_posts_by_match(spark, tables, path)
    assert again.count() == first
    assert again.groupBy("TweetID", "match").count().where("count > 1").count() == 0
    assert {"match", "hour"} <= set(again.columns)


def test_backfill_rejects_sub_millisecond_bounds(spark, scratch):
    start = dt.datetime(2026, 3, 14, 0, 0, 0, 1)
    try:
        docs.read_documents_in_range(spark, scratch, start, start + dt.timedelta(hours=1))
    except ValueError:
        return
    raise AssertionError("bounds finer than a millisecond must be rejected")
