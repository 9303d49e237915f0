cleaned AS (
    SELECT id, list_filter(regexp_split_to_array(regexp_replace(coalesce(text, ''), '[^A-Za-z \t\n\v\f\r]', '', 'g'),
                                                 '[ \t\n\v\f\r]+'), lambda x: x <> '') AS tokens
    FROM dp
), sentences AS (
    SELECT id, 1 AS sentence_no, tokens FROM cleaned WHERE len(tokens) > 0
)
