WITH /*include:distinct_posts*/, /*include:matched*/
SELECT id, match_id, created_at FROM matched
