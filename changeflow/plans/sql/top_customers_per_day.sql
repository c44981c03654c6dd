SELECT order_day, CAST(rank AS INTEGER) AS rank, customer_id, CAST(total AS DOUBLE) AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY order_day ORDER BY total DESC, customer_id) AS rank FROM (
    SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS order_day, customer_id, SUM(amount) AS total
    FROM inserts WHERE t IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
  ) WHERE total IS NOT NULL
) WHERE rank <= 3
