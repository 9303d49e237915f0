WITH /*include:distinct_posts*/, ev AS (
    SELECT "user".id AS user_id, created_at FROM dp
), g AS (
    SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                     OR created_at - lag(created_at) OVER w >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS s
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
), k AS (
    SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY created_at, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(created_at) AS session_start, max(created_at) + INTERVAL 10 MINUTE AS session_end, count(*) AS posts
FROM k GROUP BY user_id, sid
