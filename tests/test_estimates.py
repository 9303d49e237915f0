"""Estimates stay within their error bounds of the exact values (computed by DuckDB)."""

import bisect
from collections import defaultdict

import pytest

from matchmood.plans import window_jobs
from matchmood.plans.reference_sql import reference_sql
from tests.compare import duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def within_rank(values_sorted, value, q, tolerance):
    """True when ``value`` is an actual value whose rank is within ``tolerance`` of q * n."""
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value)
    hi = bisect.bisect_right(values_sorted, value)
    if lo == hi:
        return False
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_authors_within_ten_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact_sql = reference_sql("keyword_match_filter").replace(
        "SELECT id, match_id, created_at FROM matched",
        "SELECT m.match_id, date_trunc('minute', m.created_at AT TIME ZONE 'UTC') AS minute, "
        "count(DISTINCT dp.\"user\".id) AS n FROM matched m JOIN dp USING (id) GROUP BY 1, 2")
    exact = {(r[0], r[1]): r[2] for r in duck(tables).execute(exact_sql).fetchall()}
    got = {(r.match_id, r.minute): r.authors_estimate
           for r in window_jobs.approx_distinct_authors_per_minute(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_quantiles(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lag_sql = reference_sql("keyword_match_filter").replace(
        "SELECT id, match_id, created_at FROM matched",
        "SELECT m.match_id, (epoch_us(p.received_at) - epoch_us(p.created_at)) / 1e6 "
        "FROM matched m JOIN posts p USING (id)")
    lags = defaultdict(list)
    for match_id, lag in duck(tables).execute(lag_sql).fetchall():
        lags[match_id].append(lag)
    got = {r.match_id: r for r in window_jobs.approx_arrival_lag_quantiles(spark, tables).collect()}
    assert got.keys() == lags.keys()
    for match_id, values in lags.items():
        values.sort()
        row = got[match_id]
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert within_rank(values, value, q, 0.01), (match_id, q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_follower_quantiles(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    sql = reference_sql("enrich_match_posts").replace(
        "SELECT TweetID, StatusCreatedAt,", "SELECT SentimentAnalyzed, UserFollowersCount, TweetID, StatusCreatedAt,", 1)
    values = defaultdict(list)
    for row in duck(tables).execute(sql).fetchall():
        if row[1] is not None:
            values[row[0]].append(row[1])
    got = {r.SentimentAnalyzed: r for r in window_jobs.approx_follower_quantiles_by_sentiment(spark, tables).collect()}
    assert got.keys() == values.keys()
    for label, vals in values.items():
        vals.sort()
        assert got[label].rows == len(vals)
        assert within_rank(vals, got[label].p50, 0.5, 0.01)
        assert within_rank(vals, got[label].p90, 0.9, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_hashtags(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    sql = reference_sql("keyword_match_filter").replace(
        "SELECT id, match_id, created_at FROM matched",
        "SELECT tok, count(*) FROM mtok WHERE starts_with(tok, '#') AND length(tok) >= 2 GROUP BY tok")
    counts = dict(duck(tables).execute(sql).fetchall())
    n = sum(counts.values())
    got = {r.tag: r.estimate for r in window_jobs.approx_top_hashtags(spark, tables).collect()}
    assert len(got) <= 20
    assert {t for t, c in counts.items() if c > n / 20} <= set(got)
    for tag, estimate in got.items():
        assert abs(estimate - counts[tag]) <= n / 100
        assert counts[tag] >= n / 20 - n / 100
