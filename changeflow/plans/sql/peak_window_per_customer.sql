SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(total AS DOUBLE) AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, window_start) AS rn FROM (
    SELECT date_trunc('minute', t) - to_minutes(k) AS window_start, customer_id, SUM(amount) AS total
    FROM inserts, range(10) r(k) WHERE t IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
  ) WHERE total IS NOT NULL
) WHERE rn = 1
