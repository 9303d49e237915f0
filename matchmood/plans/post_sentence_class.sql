WITH /*include:distinct_posts*/, texts AS (SELECT id AS key, text FROM dp), /*include:lexicon_sets*/,
/*include:sentence_class*/, detail AS (
    SELECT c.key AS id, CASE WHEN s.score IS NULL THEN 0 ELSE 1 END AS n_sentences, coalesce(s.score, 2) AS mean_score
    FROM cleaned c LEFT JOIN sent_score s USING (key)
)
SELECT id, n_sentences, mean_score,
       CASE WHEN mean_score <= 1 THEN 0 WHEN mean_score >= 3 THEN 2 ELSE 1 END AS sentence_class
FROM detail
