SELECT c.id, c.name, c.email, COALESCE(s.order_count, 0) AS order_count, CAST(s.total AS DOUBLE) AS total
FROM customers_now c
LEFT JOIN (
  SELECT customer_id, COUNT(*) AS order_count, SUM(amount) AS total FROM inserts GROUP BY 1
) s ON s.customer_id = c.id
