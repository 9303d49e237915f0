SELECT list, lower(trim(word)) AS word, count(*) AS n_rows
FROM lexicon WHERE trim(word) <> '' GROUP BY list, lower(trim(word))
