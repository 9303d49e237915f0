WITH /*include:char_model*/
SELECT m.label, m.log_prior, (SELECT list(lt ORDER BY bucket) FROM theta WHERE theta.label = m.label) AS log_theta
FROM model m
