dots AS (
    SELECT b.key, th.label, sum(b.tf * th.lt) AS dot FROM buckets b JOIN theta th USING (bucket) GROUP BY b.key, th.label
), scored AS (
    SELECT t.key,
           max(m.log_prior + coalesce(d.dot, 0)) FILTER (WHERE m.label = 0) AS score_0,
           max(m.log_prior + coalesce(d.dot, 0)) FILTER (WHERE m.label = 1) AS score_1,
           max(m.log_prior + coalesce(d.dot, 0)) FILTER (WHERE m.label = 2) AS score_2
    FROM texts t CROSS JOIN model m LEFT JOIN dots d ON d.key = t.key AND d.label = m.label
    GROUP BY t.key
), nb AS (
    SELECT key, CASE WHEN score_0 >= score_1 AND score_0 >= score_2 THEN 0
                     WHEN score_1 >= score_2 THEN 1 ELSE 2 END AS nb_class,
           score_0, score_1, score_2
    FROM scored
)
