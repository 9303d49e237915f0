texts AS (SELECT id AS key, text FROM dp), /*include:char_buckets*/, /*include:char_model*/, /*include:nb_scores*/,
/*include:lexicon_sets*/, /*include:sentence_class*/, labels AS (
    SELECT nb.key AS id, (/*include:ensemble_names*/)[nb.nb_class + sc.sentence_class + 1] AS label
    FROM nb JOIN sc USING (key)
)
