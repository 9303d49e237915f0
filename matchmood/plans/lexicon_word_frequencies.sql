WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/,
/*include:matched*/, words AS (
    SELECT 'positive' AS list, w AS word FROM pos_words UNION ALL SELECT 'negative', w FROM neg_words
), uses AS (
    SELECT m.match_id, w.list, w.word, k.id
    FROM matched m JOIN kept_tok k ON k.id = m.id AND NOT k.is_stop JOIN words w ON w.word = lower(k.t)
)
SELECT match_id, list, word, count(*) AS uses, count(DISTINCT id) AS posts FROM uses GROUP BY ALL
