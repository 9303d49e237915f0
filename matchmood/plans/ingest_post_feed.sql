WITH /*include:feed_records*/, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) AS rn FROM feed_posts
)
SELECT id, created_at, received_at, text, source, lang, retweet_count, "user" FROM ranked WHERE rn = 1
