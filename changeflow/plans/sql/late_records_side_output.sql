SELECT topic, log_partition, log_offset, id, customer_id, t AS ordered_at, wm AS watermark,
       CAST(COUNT(*) FILTER (WHERE window_start + INTERVAL 10 MINUTE <= wm) AS INTEGER) AS dropped_windows
FROM (
  SELECT b.*, m.wm, date_trunc('minute', b.t) - to_minutes(r.k) AS window_start
  FROM (SELECT *, date_trunc('hour', log_ts AT TIME ZONE 'UTC') AS batch FROM inserts) b
  JOIN (
    SELECT batch, MAX(max_t) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm
    FROM (SELECT date_trunc('hour', log_ts AT TIME ZONE 'UTC') AS batch, MAX(t) AS max_t FROM inserts GROUP BY 1)
  ) m USING (batch), range(10) r(k)
  WHERE b.t IS NOT NULL
) c
GROUP BY topic, log_partition, log_offset, id, customer_id, t, wm
HAVING COUNT(*) FILTER (WHERE window_start + INTERVAL 10 MINUTE <= wm) > 0
