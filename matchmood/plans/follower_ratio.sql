WITH /*include:distinct_posts*/
SELECT id, "user".followers_count AS followers, "user".friends_count AS friends, /*include:ratio*/ AS ratio FROM dp
