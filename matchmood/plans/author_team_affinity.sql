WITH /*include:enriched*/, per AS (
    SELECT match, UserID, any_value(team1) AS team1, any_value(team2) AS team2,
           count(*) FILTER (WHERE UserSupports = team1) AS team1_posts,
           count(*) FILTER (WHERE UserSupports = team2) AS team2_posts,
           count(*) FILTER (WHERE UserSupports = 'Neutral') AS neutral_posts
    FROM enriched GROUP BY match, UserID
)
SELECT match, UserID, team1_posts, team2_posts, neutral_posts,
       CASE WHEN team1_posts > team2_posts THEN team1 WHEN team1_posts < team2_posts THEN team2 ELSE 'Neutral' END AS leaning
FROM per
