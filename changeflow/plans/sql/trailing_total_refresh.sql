SELECT 'TOTAL_30MIN' AS msg_key, CAST(ROUND(SUM(i.amount), 2) AS DOUBLE) AS total
FROM (SELECT date_trunc('minute', MAX(log_ts)) + INTERVAL 1 MINUTE AS tick FROM order_log) c
LEFT JOIN inserts i ON i.log_ts < c.tick AND i.t >= c.tick - INTERVAL 30 MINUTE
