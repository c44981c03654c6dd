SELECT CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total
FROM inserts WHERE t >= (SELECT MAX(log_ts) FROM order_log) - INTERVAL 30 MINUTE
