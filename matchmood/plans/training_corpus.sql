SELECT line_id, CASE corpus WHEN 'neg.txt' THEN 0 WHEN 'neutral.txt' THEN 1 ELSE 2 END AS label, text
FROM corpus_lines WHERE corpus IN ('neg.txt', 'neutral.txt', 'pos.txt')
