WITH /*include:enriched*/
SELECT match, Source, SentimentAnalyzed, count(*) AS posts FROM enriched GROUP BY ALL
