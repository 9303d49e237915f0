dp AS (
    SELECT id,
           arg_max_null(created_at, received_at) AS created_at,
           arg_max_null(text, received_at) AS text,
           arg_max_null(source, received_at) AS source,
           arg_max_null("user", received_at) AS "user"
    FROM posts
    GROUP BY id
)
