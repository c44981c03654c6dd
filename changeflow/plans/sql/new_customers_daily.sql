SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS order_day, COUNT(*) AS new_customers
FROM (SELECT customer_id, MIN(t) AS first_at FROM inserts WHERE customer_id IS NOT NULL AND t IS NOT NULL GROUP BY 1)
GROUP BY 1
