WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/,
/*include:polarity*/, /*include:matched*/, w AS (
    SELECT m.match_id, make_timestamp((epoch_us(m.created_at) // 10000000) * 10000000) AS window_start,
           count(*) AS posts, sum(f.neg) / count(*) AS negative_share
    FROM matched m JOIN flags f USING (id) GROUP BY 1, 2
)
SELECT match_id, window_start, posts, negative_share,
       lag(negative_share) OVER (PARTITION BY match_id ORDER BY window_start) AS previous_share,
       negative_share - lag(negative_share) OVER (PARTITION BY match_id ORDER BY window_start) AS change
FROM w
