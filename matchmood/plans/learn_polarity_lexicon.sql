WITH lines AS (
    SELECT line_id, corpus = 'pos.txt' AS pos, lower(regexp_replace(text, '[^A-Za-z \t\n\v\f\r]', '', 'g')) AS text
    FROM corpus_lines WHERE corpus IN ('pos.txt', 'neg.txt')
), held AS (
    SELECT DISTINCT line_id, pos, word FROM lines, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS u(word) WHERE word <> ''
), counts AS (
    SELECT word, count(*) FILTER (WHERE pos) AS pos_lines, count(*) FILTER (WHERE NOT pos) AS neg_lines FROM held GROUP BY word
), totals AS (
    SELECT count(*) FILTER (WHERE pos) + 2 AS p, count(*) FILTER (WHERE NOT pos) + 2 AS n FROM lines
), scored AS (
    SELECT word, pos_lines, neg_lines, ln(((pos_lines + 1) / t.p) / ((neg_lines + 1) / t.n)) AS weight,
           weight / sqrt(1 / (pos_lines + 1) + 1 / (neg_lines + 1)) AS z
    FROM counts, totals t
)
SELECT *, CASE WHEN z >= 1.96 THEN 'positive' WHEN z <= -1.96 THEN 'negative' END AS list FROM scored
