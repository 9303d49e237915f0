WITH /*include:distinct_posts*/, /*include:matched*/, per AS (
    SELECT m.match_id, p."user".id AS user_id, max(p."user".followers_count) AS followers,
           count(DISTINCT m.id) AS posts
    FROM matched m JOIN posts p USING (id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY followers DESC, user_id) AS rank
    FROM per WHERE followers IS NOT NULL
)
SELECT match_id, rank::INT AS rank, user_id, followers, posts FROM ranked WHERE rank <= 10
