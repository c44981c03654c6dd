SELECT tk.tick_at, CAST(SUM(i.amount) AS DOUBLE) AS total
FROM (
  SELECT unnest(generate_series(date_trunc('minute', MIN(log_ts)) + INTERVAL 1 MINUTE,
                                date_trunc('minute', MAX(log_ts)) + INTERVAL 1 MINUTE,
                                INTERVAL 1 MINUTE)) AS tick_at
  FROM order_log
) tk
LEFT JOIN inserts i ON i.log_ts < tk.tick_at AND i.t >= tk.tick_at - INTERVAL 30 MINUTE
GROUP BY 1
