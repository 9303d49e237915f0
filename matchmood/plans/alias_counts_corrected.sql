WITH /*include:distinct_posts*/, /*include:matched*/, ctok AS (
    SELECT id, list_transform(
               regexp_extract_all(coalesce(text, ''), '(?:^|[ \t\n\v\f\r])[^ \t\n\v\f\r\p{L}\p{Nd}_#@]*([\p{L}\p{Nd}_#@](?:[^ \t\n\v\f\r]*[\p{L}\p{Nd}_#@])?)', 1),
               lambda t: lower(t)) AS toks
    FROM dp
), phrases AS (
    SELECT DISTINCT team, words FROM (
        SELECT team, list_filter(regexp_split_to_array(lower(trim(piece)), '[ \t\n\v\f\r]+'), lambda w: w <> '') AS words
        FROM team_aliases, unnest(string_split(alias, ',')) AS u(piece)
    ) WHERE len(words) > 0
), hits AS (
    SELECT m.id, m.match_id, p.team, count(*) AS n
    FROM matched m JOIN ctok USING (id) JOIN matches x USING (match_id)
    JOIN phrases p ON p.team IN (x.team1, x.team2),
    unnest(range(1, len(ctok.toks) - len(p.words) + 2)) AS r(i)
    WHERE list_slice(ctok.toks, i, i + len(p.words) - 1) = p.words
    GROUP BY ALL
), counts AS (
    SELECT m.id, m.match_id,
           coalesce(sum(h.n) FILTER (WHERE h.team = x.team1), 0)::INT AS team1_count,
           coalesce(sum(h.n) FILTER (WHERE h.team = x.team2), 0)::INT AS team2_count
    FROM matched m JOIN matches x USING (match_id)
    LEFT JOIN hits h ON h.id = m.id AND h.match_id = m.match_id
    GROUP BY m.id, m.match_id
)
SELECT id, match_id, team1_count, team2_count, (team1_count - team2_count)::INT AS margin FROM counts
