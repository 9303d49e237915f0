WITH /*include:distinct_posts*/, /*include:matched*/, during AS (
    SELECT m.match_id, dp.id, dp."user".id AS author, EXISTS (SELECT 1 FROM matched x WHERE x.id = dp.id AND x.match_id = m.match_id) AS caught
    FROM dp JOIN matches m ON dp.created_at >= m.starts_at AND dp.created_at < m.ends_at
    WHERE dp."user".id IS NOT NULL
), everyone AS (
    SELECT match_id, count(DISTINCT author) FILTER (caught) AS all_a, count(DISTINCT author) FILTER (NOT caught) AS all_b FROM during GROUP BY ALL
), words AS (
    SELECT match_id, tok AS token, count(DISTINCT author) FILTER (caught) AS a, count(DISTINCT author) FILTER (NOT caught) AS b,
           count(DISTINCT id) FILTER (NOT caught) AS new_posts
    FROM during JOIN mtok USING (id) WHERE tok <> '' GROUP BY ALL
), scored AS (
    SELECT *, ln(((a + 1) / (all_a + 2)) / ((b + 1) / (all_b + 2))) / sqrt(1 / (a + 1) + 1 / (b + 1)) AS score
    FROM words JOIN everyone USING (match_id) WHERE a > 0 AND b > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY score DESC, token) AS rank FROM scored
)
SELECT match_id, rank::INT AS rank, token, a AS authors, new_posts, score FROM ranked WHERE rank <= 10
