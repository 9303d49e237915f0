WITH /*include:enriched*/
SELECT match, count(*) AS posts, count(DISTINCT UserID) AS authors,
       count(*) FILTER (WHERE isRetweeted = 'Yes') AS retweets,
       count(*) FILTER (WHERE SentimentAnalyzed IN ('MildlyPositive', 'ExtremePositive')) AS positive,
       count(*) FILTER (WHERE SentimentAnalyzed IN ('MildlyNegative', 'ExtremeNegative')) AS negative,
       count(*) FILTER (WHERE SentimentAnalyzed = 'Neutral') AS neutral,
       count(*) FILTER (WHERE UserSupports = team1) AS team1_support,
       count(*) FILTER (WHERE UserSupports = team2) AS team2_support
FROM enriched GROUP BY match
