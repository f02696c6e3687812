WITH p AS (
  SELECT DISTINCT ON (ping_id) ping_id, "timestamp", received_at, source FROM ais_positions
), d AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour_utc, source,
         (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS delay_s
  FROM p
)
SELECT timezone('UTC', hour_utc) AS hour, source, count(*) AS pings,
       quantile_cont(delay_s, 0.5) AS median_delay_s, max(delay_s) AS max_delay_s,
       sum(CASE WHEN delay_s > 3600 THEN 1 ELSE 0 END) AS late
FROM d
GROUP BY hour_utc, source
