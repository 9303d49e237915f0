WITH /*include:restored*/, numbered AS (
    SELECT *, row_number() OVER () AS key FROM parsed
), texts AS (
    SELECT key, CASE WHEN v.Tweet = 'N.A.' THEN '' ELSE v.Tweet END AS text FROM numbered
), /*include:char_buckets*/,
/*include:char_model*/, /*include:nb_scores*/, /*include:lexicon_sets*/, /*include:sentence_class*/
SELECT n.file, n.line_no, TRY_CAST(n.v.TweetID AS BIGINT) AS TweetID, n.v.SentimentAnalyzed AS old_label, nb.nb_class, sc.sentence_class,
       (/*include:ensemble_names*/)[nb.nb_class + sc.sentence_class + 1] AS label
FROM numbered n JOIN nb USING (key) JOIN sc USING (key)
