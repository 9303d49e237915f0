WITH /*include:distinct_posts*/
SELECT id, coalesce(/*include:client_case*/, 'Others') AS client FROM dp
