WITH /*include:distinct_posts*/
SELECT id, coalesce("user".location, 'N.A.') AS user_location, coalesce("user".time_zone, 'N.A.') AS user_time_zone
FROM dp
