WITH /*include:distinct_posts*/
SELECT id, CASE WHEN starts_with(text, 'RT') THEN 'Yes' ELSE 'No' END AS is_retweeted FROM dp
