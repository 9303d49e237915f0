WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/,
/*include:polarity*/, k AS (
    SELECT *, epoch_us(created_at) // 5000000 AS k0 FROM flags
), both_windows AS (
    SELECT k0 AS k, pos, neg, neutral FROM k UNION ALL SELECT k0 - 1, pos, neg, neutral FROM k
)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 10000000) AS window_end,
       sum(pos) AS positive, sum(neg) AS negative, sum(neutral) AS neutral, count(*) AS posts
FROM both_windows GROUP BY k
