WITH /*include:csv_fields*/, ex AS (
    SELECT row_number() OVER () AS key, text, label FROM csv_labelled WHERE label IS NOT NULL
), texts AS (SELECT key, text FROM ex), /*include:char_buckets*/, /*include:char_model*/, /*include:nb_scores*/,
pairs AS (SELECT ex.label, nb.nb_class AS pred FROM ex JOIN nb USING (key)),
per AS (
    SELECT c.label,
           count(p.label) FILTER (WHERE p.label = c.label) AS support,
           count(p.label) FILTER (WHERE p.label = c.label AND p.pred = c.label) AS tp,
           count(p.label) FILTER (WHERE p.pred = c.label AND p.label <> c.label) AS fp,
           count(p.label) FILTER (WHERE p.label = c.label AND p.pred <> c.label) AS fn
    FROM (SELECT * FROM (VALUES (0), (1), (2)) v(label)) c CROSS JOIN pairs p
    GROUP BY c.label
), metrics AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
    FROM per
)
SELECT label, support, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       (SELECT count(*) FILTER (WHERE label = pred) / count(*) FROM pairs) AS accuracy
FROM metrics
