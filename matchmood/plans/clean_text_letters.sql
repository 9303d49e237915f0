WITH /*include:distinct_posts*/
SELECT id, regexp_replace(coalesce(text, ''), '[^A-Za-z \t\n\v\f\r]', '', 'g') AS cleaned FROM dp
