mtok AS (
    SELECT id, created_at,
           lower(regexp_replace(t, '^[^\p{L}\p{Nd}_#@]+|[^\p{L}\p{Nd}_#@]+$', '', 'g')) AS tok
    FROM dp, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS u(t)
    WHERE text IS NOT NULL
), kw AS (
    SELECT DISTINCT match_id, starts_at, ends_at, lower(trim(k)) AS k
    FROM matches, unnest(keywords) AS u(k)
), forms AS (
    SELECT match_id, starts_at, ends_at, k AS form FROM kw WHERE k <> ''
    UNION SELECT match_id, starts_at, ends_at, '#' || k FROM kw WHERE k <> '' AND left(k, 1) NOT IN ('#', '@')
    UNION SELECT match_id, starts_at, ends_at, '@' || k FROM kw WHERE k <> '' AND left(k, 1) NOT IN ('#', '@')
), matched AS (
    SELECT DISTINCT t.id, f.match_id, t.created_at
    FROM mtok t JOIN forms f ON t.tok = f.form
    WHERE t.tok <> '' AND t.created_at >= f.starts_at AND t.created_at < f.ends_at
)
