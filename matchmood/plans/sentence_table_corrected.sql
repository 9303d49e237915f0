WITH /*include:distinct_posts*/, pieces AS (
    SELECT id, regexp_split_to_array(text, '[.!?]+') AS parts FROM dp WHERE text IS NOT NULL
), numbered AS (
    SELECT id, unnest(parts) AS piece, unnest(range(1, len(parts) + 1)) AS pos FROM pieces
), toks AS (
    SELECT id, pos, list_filter(regexp_split_to_array(regexp_replace(piece, '[^A-Za-z \t\n\v\f\r]', '', 'g'),
                                                      '[ \t\n\v\f\r]+'), lambda x: x <> '') AS tokens
    FROM numbered
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY pos) AS sentence_no,
       array_to_string(tokens, ' ') AS sentence, len(tokens) AS n_tokens
FROM toks WHERE len(tokens) > 0
