SELECT customer_id, MIN(t) AS first_ordered_at, MAX(t) AS last_ordered_at,
       COUNT(*) AS order_count, COUNT(DISTINCT id) AS distinct_orders
FROM inserts WHERE customer_id IS NOT NULL GROUP BY 1
