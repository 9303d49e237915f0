WITH /*include:vectors*/, ex AS (
    SELECT label, features FROM vectors WHERE len(features) = 3 AND list_min(features) >= 0
), n AS (
    SELECT label, count(*) AS n_c, sum(features[1]) AS t1, sum(features[2]) AS t2, sum(features[3]) AS t3 FROM ex GROUP BY label
)
SELECT label, ln((n_c + 1) / ((SELECT count(*) FROM ex) + (SELECT count(*) FROM n))) AS log_prior,
       [ln((t1 + 1) / (t1 + t2 + t3 + 3)), ln((t2 + 1) / (t1 + t2 + t3 + 3)), ln((t3 + 1) / (t1 + t2 + t3 + 3))] AS log_theta
FROM n
