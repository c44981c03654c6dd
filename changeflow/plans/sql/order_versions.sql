SELECT id, CAST(version AS INTEGER) AS version, op, customer_id, CAST(amount AS DOUBLE) AS amount, ordered_at,
       log_ts AS valid_from, valid_to
FROM (
  SELECT *, lead(log_ts) OVER w AS valid_to,
         SUM(CASE WHEN op IN ('r', 'c', 'u') THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM o_changes WINDOW w AS (PARTITION BY id ORDER BY log_offset, log_partition)
) WHERE op IN ('r', 'c', 'u')
