cleaned AS (
    SELECT key, list_filter(regexp_split_to_array(regexp_replace(coalesce(text, ''), '[^A-Za-z \t\n\v\f\r]', '', 'g'),
                                                  '[ \t\n\v\f\r]+'), lambda x: x <> '') AS tokens
    FROM texts
), sent_tok AS (
    SELECT key, lower(unnest(tokens)) AS t FROM cleaned WHERE len(tokens) > 0
), sent_score AS (
    SELECT s.key, least(4, greatest(0, 2 + count(p.w) - count(n.w))) AS score
    FROM sent_tok s LEFT JOIN pos_words p ON p.w = s.t LEFT JOIN neg_words n ON n.w = s.t
    GROUP BY s.key
), sc AS (
    SELECT c.key, CASE WHEN s.score IS NULL THEN 1 WHEN s.score <= 1 THEN 0 WHEN s.score >= 3 THEN 2 ELSE 1 END AS sentence_class
    FROM cleaned c LEFT JOIN sent_score s USING (key)
)
