WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/
SELECT dp.id, coalesce(string_agg(k.t, ' ' ORDER BY k.pos) FILTER (WHERE NOT k.is_stop), '') AS kept,
       count(k.t) FILTER (WHERE k.is_stop)::INT AS n_removed
FROM dp LEFT JOIN kept_tok k ON k.id = dp.id
GROUP BY dp.id
