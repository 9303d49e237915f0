WITH /*include:distinct_posts*/, /*include:matched*/, tags AS (
    SELECT m.match_id, m.id, t.tok AS tag
    FROM matched m JOIN mtok t USING (id)
    WHERE starts_with(t.tok, '#') AND length(t.tok) >= 2
), per AS (
    SELECT match_id, tag, count(*) AS occurrences, count(DISTINCT id) AS posts_with_tag FROM tags GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY occurrences DESC, tag) AS rank FROM per
)
SELECT match_id, rank::INT AS rank, tag, occurrences, posts_with_tag FROM ranked WHERE rank <= 10
