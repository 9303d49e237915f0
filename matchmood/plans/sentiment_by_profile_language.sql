WITH /*include:enriched*/
SELECT match, UserLang, SentimentAnalyzed, count(*) AS posts FROM enriched GROUP BY ALL
