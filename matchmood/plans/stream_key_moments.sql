WITH /*include:distinct_posts*/, /*include:matched*/, own AS (
    SELECT x.*, m.starts_at, m.ends_at, epoch(date_trunc('minute', x.created_at))::BIGINT // 60 AS minute,
           epoch(date_trunc('minute', m.starts_at))::BIGINT // 60 AS first_minute
    FROM matched x JOIN matches m USING (match_id)
), per AS (
    SELECT match_id, minute, first_minute, count(*) AS posts FROM own GROUP BY ALL
), levels AS (
    SELECT p.*, coalesce((SELECT sum(q.posts) FROM per q WHERE q.match_id = p.match_id AND q.minute BETWEEN p.minute - 10 AND p.minute - 1), 0) / 10 AS usual FROM per p
), busy AS (
    SELECT *, minute - row_number() OVER (PARTITION BY match_id ORDER BY minute) AS run
    FROM levels WHERE minute >= first_minute + 10 AND posts > usual + 2 * sqrt(usual + 1)
), moments AS (
    SELECT match_id, min(minute) AS minute, count(*)::INT AS minutes, sum(posts)::BIGINT AS posts, arg_min(usual, minute) AS usual FROM busy GROUP BY match_id, run
), tokens AS (
    SELECT DISTINCT o.match_id, o.id, o.minute, t.tok FROM own o JOIN mtok t USING (id)
    WHERE t.tok <> '' AND NOT EXISTS (SELECT 1 FROM forms f WHERE f.match_id = o.match_id AND f.form = t.tok)
), overall AS (
    SELECT match_id, tok, count(*) AS in_match FROM tokens GROUP BY ALL
), total AS (
    SELECT match_id, count(*) AS n FROM own GROUP BY ALL
), said AS (
    SELECT m.match_id, m.minute, m.posts, t.tok, count(*) AS k
    FROM moments m JOIN tokens t ON t.match_id = m.match_id AND t.minute BETWEEN m.minute AND m.minute + m.minutes - 1 GROUP BY ALL
), ranked AS (
    SELECT s.match_id, s.minute, s.tok, row_number() OVER (PARTITION BY s.match_id, s.minute ORDER BY round(k * ln(k * n / (s.posts * in_match)), 6) DESC, s.tok) AS place
    FROM said s JOIN overall o ON o.match_id = s.match_id AND o.tok = s.tok JOIN total t ON t.match_id = s.match_id
), words AS (
    SELECT match_id, minute, list(tok ORDER BY place) AS words FROM ranked WHERE place <= 3 GROUP BY ALL
)
SELECT match_id, make_timestamp(minute * 60000000) AS started_at, minutes, posts, usual::DOUBLE AS usual, coalesce(words, []) AS words
FROM moments LEFT JOIN words USING (match_id, minute)
