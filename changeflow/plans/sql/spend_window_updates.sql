SELECT batch AT TIME ZONE 'UTC' AS batch_hour, window_start, window_start + INTERVAL 10 MINUTE AS window_end, customer_id,
       CAST(SUM(s) OVER (PARTITION BY window_start, customer_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total
FROM (
  SELECT batch, window_start, customer_id, SUM(amount) AS s
  FROM (
  SELECT b.*, m.wm, date_trunc('minute', b.t) - to_minutes(r.k) AS window_start
  FROM (SELECT *, date_trunc('hour', log_ts AT TIME ZONE 'UTC') AS batch FROM inserts) b
  JOIN (
    SELECT batch, MAX(max_t) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm
    FROM (SELECT date_trunc('hour', log_ts AT TIME ZONE 'UTC') AS batch, MAX(t) AS max_t FROM inserts GROUP BY 1)
  ) m USING (batch), range(10) r(k)
  WHERE b.t IS NOT NULL
) c
  WHERE wm IS NULL OR window_start + INTERVAL 10 MINUTE > wm
  GROUP BY 1, 2, 3
)
