WITH /*include:feed_records*/, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) AS rn FROM feed_posts
), dp AS (
    SELECT id, created_at, text, source, "user" FROM ranked WHERE rn = 1
), /*include:enriched_from_dp*/, /*include:documents*/
SELECT match, TweetID, doc FROM docs
WHERE TweetID NOT IN (SELECT id FROM feed_deletes WHERE id IS NOT NULL)
