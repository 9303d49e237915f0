WITH /*include:enriched*/
SELECT match, UserSupports AS supports, SentimentAnalyzed AS sentiment, count(*) AS posts
FROM enriched GROUP BY ALL
