WITH /*include:distinct_posts*/, texts AS (SELECT id AS key, text FROM dp), /*include:char_buckets*/,
/*include:char_model*/, /*include:nb_scores*/
SELECT key AS id, nb_class, score_0, score_1, score_2 FROM nb
