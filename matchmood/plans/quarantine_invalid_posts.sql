SELECT id, received_at, 'null_text' AS reason FROM posts WHERE text IS NULL
UNION ALL
SELECT id, received_at, 'blank_text' FROM posts WHERE text IS NOT NULL AND regexp_full_match(text, '[ \t\n\v\f\r]*')
UNION ALL
SELECT id, received_at, 'missing_user' FROM posts WHERE "user".id IS NULL
UNION ALL
SELECT id, received_at, 'clock_skew' FROM posts WHERE received_at < created_at
