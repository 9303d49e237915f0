WITH /*include:distinct_posts*/, texts AS (SELECT id AS key, text FROM dp), /*include:char_buckets*/,
/*include:char_model*/, /*include:nb_scores*/,
hours AS (SELECT id, date_trunc('hour', created_at) AS hour FROM dp),
p AS (
    SELECT hour, bucket, sum(tf) / sum(sum(tf)) OVER (PARTITION BY hour) AS p
    FROM buckets JOIN hours ON id = key GROUP BY hour, bucket
), q AS (
    SELECT bucket, sum(t) / sum(sum(t)) OVER () AS q FROM m_counts GROUP BY bucket
), every AS (
    SELECT h.hour, r.range AS bucket, coalesce(p.p, 0) AS p, coalesce(q.q, 0) AS q
    FROM (SELECT DISTINCT hour FROM p) h CROSS JOIN range(900) r
    LEFT JOIN p ON p.hour = h.hour AND p.bucket = r.range LEFT JOIN q ON q.bucket = r.range
), drift AS (
    SELECT hour, sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                     + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2 AS drift
    FROM every GROUP BY hour
)
SELECT h.hour, count(*) AS posts, avg((nb_class = 0)::INT) AS share_0, avg((nb_class = 1)::INT) AS share_1,
       avg((nb_class = 2)::INT) AS share_2, any_value(d.drift) AS drift
FROM hours h JOIN nb ON nb.key = h.id LEFT JOIN drift d ON d.hour = h.hour GROUP BY h.hour
