SELECT CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS log_day, COUNT(*) AS inserts,
       COUNT(*) FILTER (WHERE log_ts - t > INTERVAL 10 MINUTE) AS late_10m,
       COUNT(*) FILTER (WHERE t > log_ts) AS future,
       MAX((epoch_us(log_ts) - epoch_us(t)) / 1e6) AS max_lag_seconds
FROM inserts WHERE t IS NOT NULL GROUP BY 1
