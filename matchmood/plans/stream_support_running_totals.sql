WITH /*include:enriched*/
SELECT match, UserSupports AS supports, count(*) AS posts FROM enriched GROUP BY ALL
