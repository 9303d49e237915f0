WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "user".id ORDER BY received_at DESC, id DESC) AS rn
    FROM posts
), agg AS (
    SELECT "user".id AS user_id, min(created_at) AS first_post_at, max(created_at) AS last_post_at,
           count(DISTINCT id) AS posts
    FROM posts GROUP BY "user".id
)
SELECT a.user_id, r."user".screen_name AS screen_name, r."user".name AS name,
       r."user".friends_count AS friends_count, r."user".favourites_count AS favourites_count,
       r."user".followers_count AS followers_count, r."user".statuses_count AS statuses_count,
       r."user".lang AS lang, r."user".location AS location, r."user".time_zone AS time_zone,
       a.first_post_at, a.last_post_at, a.posts
FROM agg a JOIN ranked r ON r."user".id IS NOT DISTINCT FROM a.user_id AND r.rn = 1
