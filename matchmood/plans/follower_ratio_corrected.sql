WITH /*include:distinct_posts*/
SELECT id, CASE WHEN "user".friends_count = 0 THEN NULL
                ELSE ("user".followers_count::FLOAT / "user".friends_count::FLOAT)::FLOAT END AS ratio
FROM dp
