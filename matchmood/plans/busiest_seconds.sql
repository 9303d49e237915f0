WITH /*include:distinct_posts*/, /*include:matched*/, per AS (
    SELECT match_id, date_trunc('second', created_at AT TIME ZONE 'UTC') AS second, count(DISTINCT id) AS posts
    FROM matched GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY posts DESC, second) AS rank FROM per
)
SELECT match_id, rank::INT AS rank, second, posts FROM ranked WHERE rank <= 5
