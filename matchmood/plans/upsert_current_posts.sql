WITH /*include:feed_records*/, candidates AS (
    SELECT id, created_at, received_at, text, source, lang, retweet_count, "user",
           'posts' AS origin, 1 AS origin_rank, -1 AS record_id
    FROM posts
    UNION ALL
    SELECT id, created_at, received_at, text, source, lang, retweet_count, "user", 'feed', 0, record_id
    FROM feed_posts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, origin_rank DESC, record_id DESC) AS rn
    FROM candidates
)
SELECT id, created_at, received_at, text, source, lang, retweet_count, "user", origin
FROM ranked WHERE rn = 1 AND id NOT IN (SELECT id FROM feed_deletes WHERE id IS NOT NULL)
