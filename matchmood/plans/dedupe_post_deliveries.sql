SELECT id,
       arg_min_null(created_at, received_at) AS created_at,
       min(received_at) AS received_at,
       arg_min_null(text, received_at) AS text,
       arg_min_null(source, received_at) AS source,
       arg_min_null(lang, received_at) AS lang,
       arg_min_null(retweet_count, received_at) AS retweet_count,
       arg_min_null("user", received_at) AS "user",
       count(*) AS copies
FROM posts
GROUP BY id
