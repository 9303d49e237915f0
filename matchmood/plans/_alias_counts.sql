aliases AS (
    SELECT DISTINCT team, alias FROM team_aliases
), space_tok AS (
    SELECT m.id, m.match_id, x.team1, x.team2, t
    FROM matched m JOIN matches x USING (match_id) JOIN dp USING (id),
         unnest(string_split(coalesce(dp.text, ''), ' ')) AS u(t)
), mentions AS (
    SELECT m.id, m.match_id,
           (SELECT count(*) FROM space_tok s JOIN aliases a ON a.alias = s.t AND a.team = s.team1
             WHERE s.id = m.id AND s.match_id = m.match_id)::INT AS team1_count,
           (SELECT count(*) FROM space_tok s JOIN aliases a ON a.alias = s.t AND a.team = s.team2
             WHERE s.id = m.id AND s.match_id = m.match_id)::INT AS team2_count
    FROM matched m
)
