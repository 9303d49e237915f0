pos_words AS (
    SELECT DISTINCT lower(trim(word)) AS w FROM lexicon WHERE list = 'positive' AND trim(word) <> ''
), neg_words AS (
    SELECT DISTINCT lower(trim(word)) AS w FROM lexicon WHERE list = 'negative' AND trim(word) <> ''
), stop_words AS (
    SELECT DISTINCT trim(word) AS w FROM lexicon WHERE list = 'stop' AND trim(word) <> ''
)
