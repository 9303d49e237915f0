WITH /*include:distinct_posts*/, texts AS (SELECT id AS key, text FROM dp), /*include:char_buckets*/,
/*include:char_model*/, /*include:nb_scores*/, /*include:lexicon_sets*/, /*include:sentence_class*/,
pairs AS (SELECT nb.nb_class, sc.sentence_class FROM nb JOIN sc USING (key))
SELECT nb_class, sentence_class, count(*) AS posts, count(*) / (SELECT count(*) FROM pairs) AS share
FROM pairs GROUP BY nb_class, sentence_class
