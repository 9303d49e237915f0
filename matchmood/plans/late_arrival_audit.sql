WITH d AS (
    SELECT /*include:window10*/ AS window_start, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag
    FROM posts
)
SELECT window_start, count(*) AS deliveries, count(*) FILTER (WHERE lag > 60) AS late, max(lag) AS max_lag_s
FROM d GROUP BY window_start
