corpus AS (
    SELECT line_id, CASE corpus WHEN 'neg.txt' THEN 0 WHEN 'neutral.txt' THEN 1 ELSE 2 END AS label, text
    FROM corpus_lines WHERE corpus IN ('neg.txt', 'neutral.txt', 'pos.txt')
), m_chars AS (
    SELECT label, unicode(ch) AS cp FROM corpus, unnest(regexp_extract_all(text, '(?s).')) AS u(ch)
), m_units AS (
    SELECT label, unnest(CASE WHEN cp < 65536 THEN [cp]
                              ELSE [55296 + (cp - 65536) // 1024, 56320 + (cp - 65536) % 1024] END) AS unit
    FROM m_chars
), m_counts AS (
    SELECT label, unit % 900 AS bucket, count(*) AS t FROM m_units GROUP BY label, unit % 900
), classes AS (
    SELECT * FROM (VALUES (0), (1), (2)) v(label)
), n_c AS (
    SELECT c.label, count(corpus.line_id) AS n FROM classes c LEFT JOIN corpus USING (label) GROUP BY c.label
), t_c AS (
    SELECT c.label, coalesce(sum(m.t), 0) AS t FROM classes c LEFT JOIN m_counts m USING (label) GROUP BY c.label
), theta AS (
    SELECT c.label, b.bucket, ln((coalesce(m.t, 0) + 1) / (t_c.t + 900)) AS lt
    FROM classes c CROSS JOIN (SELECT range AS bucket FROM range(900)) b
    JOIN t_c ON t_c.label = c.label
    LEFT JOIN m_counts m ON m.label = c.label AND m.bucket = b.bucket
), model AS (
    SELECT label, ln((n + 1) / ((SELECT sum(n) FROM n_c) + 3)) AS log_prior FROM n_c
)
