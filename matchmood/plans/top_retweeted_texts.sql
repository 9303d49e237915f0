WITH /*include:distinct_posts*/, /*include:matched*/, rts AS (
    SELECT m.match_id, m.id, dp.text[strpos(dp.text, ': ') + 2:] AS original
    FROM matched m JOIN dp USING (id)
    WHERE starts_with(dp.text, 'RT @') AND strpos(dp.text, ': ') > 0
), per AS (
    SELECT match_id, original, count(DISTINCT id) AS retweets FROM rts GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY retweets DESC, original COLLATE "binary") AS rank FROM per
)
SELECT match_id, rank::INT AS rank, original, retweets FROM ranked WHERE rank <= 10
