polarity AS (
    SELECT dp.id, dp.created_at, count(p.w) AS p, count(n.w) AS n
    FROM dp
    LEFT JOIN kept_tok k ON k.id = dp.id AND NOT k.is_stop
    LEFT JOIN pos_words p ON p.w = lower(k.t)
    LEFT JOIN neg_words n ON n.w = lower(k.t)
    GROUP BY dp.id, dp.created_at
), flags AS (
    SELECT id, created_at, (p > n)::INT AS pos, (n > p)::INT AS neg, (p = n)::INT AS neutral FROM polarity
)
