WITH /*include:distinct_posts*/
SELECT id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || '+0000' AS created_at_text FROM dp
