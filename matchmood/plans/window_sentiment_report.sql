WITH /*include:distinct_posts*/, /*include:sentences*/, /*include:lexicon_sets*/, /*include:kept_tokens*/,
/*include:polarity*/, w AS (
    SELECT /*include:window10*/ AS window_start, sum(pos) AS positive, sum(neg) AS negative, sum(neutral) AS neutral
    FROM flags GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, positive, negative, neutral,
       'Positive: ' || positive || ' Negative:' || negative || ' Neutral:' || neutral AS line
FROM w
