WITH /*include:feed_records*/, fed AS (
    SELECT * FROM feed_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) = 1
), landed AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT coalesce(l.id, f.id) AS id,
       CASE WHEN f.id IS NULL THEN 'posts_only' WHEN l.id IS NULL THEN 'feed_only' ELSE 'both' END AS status,
       CASE WHEN f.id IS NOT NULL AND l.id IS NOT NULL THEN list_filter([
           CASE WHEN date_trunc('second', l.created_at) IS DISTINCT FROM date_trunc('second', f.created_at) THEN 'created_at' END,
           CASE WHEN l.text IS DISTINCT FROM f.text THEN 'text' END, CASE WHEN l.source IS DISTINCT FROM f.source THEN 'source' END,
           CASE WHEN l.lang IS DISTINCT FROM f.lang THEN 'lang' END, CASE WHEN l.user.id IS DISTINCT FROM f.user.id THEN 'user.id' END
       ], lambda x: x IS NOT NULL) END AS differing,
       coalesce(l.id, f.id) IN (SELECT id FROM feed_deletes WHERE id IS NOT NULL) AS deleted
FROM landed l FULL JOIN fed f ON l.id = f.id
