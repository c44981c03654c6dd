SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank,
       customer_id, CAST(total AS DOUBLE) AS total, order_count
FROM (
  SELECT customer_id, SUM(amount) AS total, COUNT(*) AS order_count
  FROM inserts WHERE customer_id IS NOT NULL GROUP BY 1
) WHERE total IS NOT NULL
ORDER BY total DESC, customer_id LIMIT 10
