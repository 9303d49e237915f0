kept_tok AS (
    SELECT c.id, c.t, c.pos, s.w IS NOT NULL AS is_stop
    FROM (SELECT id, unnest(tokens) AS t, unnest(range(1, len(tokens) + 1)) AS pos FROM cleaned) c
    LEFT JOIN stop_words s ON s.w = c.t
)
