WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, tok AS (
    SELECT id, sentence_no, lower(unnest(tokens)) AS t FROM sentences
), hits AS (
    SELECT s.id, s.sentence_no, count(p.w)::INT AS hits_pos, count(n.w)::INT AS hits_neg
    FROM tok s LEFT JOIN pos_words p ON p.w = s.t LEFT JOIN neg_words n ON n.w = s.t
    GROUP BY s.id, s.sentence_no
)
SELECT id, sentence_no, hits_pos, hits_neg, least(4, greatest(0, 2 + hits_pos - hits_neg)) AS score FROM hits
