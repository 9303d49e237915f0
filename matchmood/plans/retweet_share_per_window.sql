WITH /*include:distinct_posts*/, /*include:matched*/
SELECT m.match_id, make_timestamp((epoch_us(m.created_at) // 10000000) * 10000000) AS window_start,
       count(*) AS posts, count(*) FILTER (WHERE starts_with(dp.text, 'RT')) AS retweets,
       count(*) FILTER (WHERE starts_with(dp.text, 'RT')) / count(*) AS share
FROM matched m JOIN dp USING (id) GROUP BY 1, 2
