WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/,
/*include:polarity*/, moods AS (
    SELECT dp.id, dp.text, neutral,
           regexp_matches(dp.text, '[\x{1F60D}\x{2764}\x{1F44F}\x{1F64C}]') AS glad,
           regexp_matches(dp.text, '[\x{1F621}\x{1F494}]') AS angry
    FROM dp JOIN flags USING (id)
    WHERE dp.text IS NOT NULL AND NOT starts_with(dp.text, 'RT @')
), labelled AS (
    SELECT id, CASE WHEN glad AND NOT angry THEN 2 WHEN angry AND NOT glad THEN 0 WHEN NOT glad AND NOT angry AND neutral = 1 THEN 1 END::INT AS label,
           regexp_replace(regexp_replace(text, '[\x{1F60D}\x{2764}\x{1F44F}\x{1F64C}\x{1F621}\x{1F494}]\x{FE0F}?', '', 'g'), '[\r\n]+', ' ', 'g') AS text
    FROM moods
)
SELECT * FROM labelled WHERE label IS NOT NULL AND trim(text, E' \t') <> ''
