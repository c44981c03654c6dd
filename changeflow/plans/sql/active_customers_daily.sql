SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS order_day, COUNT(DISTINCT customer_id) AS customers
FROM inserts WHERE t IS NOT NULL GROUP BY 1
