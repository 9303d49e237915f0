WITH /*include:distinct_posts*/
SELECT id, coalesce(/*include:language_case*/, 'Others') AS user_lang
FROM (SELECT id, "user".lang AS code FROM dp)
