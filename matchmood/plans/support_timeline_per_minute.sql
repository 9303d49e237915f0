WITH /*include:enriched*/
SELECT match, date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute,
       count(*) FILTER (WHERE UserSupports = team1) AS team1_posts,
       count(*) FILTER (WHERE UserSupports = team2) AS team2_posts,
       count(*) FILTER (WHERE UserSupports = 'Neutral') AS neutral_posts,
       count(*) AS posts
FROM enriched GROUP BY 1, 2
