support AS (
    SELECT m.id, m.match_id, l.label, m.team1_count - m.team2_count AS margin, x.team1, x.team2,
           CASE
               WHEN m.team1_count = m.team2_count OR l.label = 'Neutral' THEN 'Neutral'
               WHEN l.label = 'MildlyPositive' THEN CASE WHEN m.team1_count > m.team2_count THEN x.team1 ELSE x.team2 END
               ELSE CASE WHEN m.team1_count > m.team2_count THEN x.team2 ELSE x.team1 END
           END AS supports
    FROM mentions m JOIN labels l USING (id) JOIN matches x USING (match_id)
)
