WITH texts AS (SELECT line_id AS key, text FROM corpus_lines WHERE corpus = 'test.txt'), /*include:char_buckets*/,
/*include:char_model*/, /*include:nb_scores*/, /*include:lexicon_sets*/, /*include:sentence_class*/
SELECT t.key AS line_id, t.text, nb.nb_class, sc.sentence_class,
       (/*include:ensemble_names*/)[nb.nb_class + sc.sentence_class + 1] AS label
FROM texts t JOIN nb USING (key) JOIN sc USING (key)
