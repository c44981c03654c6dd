SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS order_day, customer_id,
       CAST(SUM(amount) AS DOUBLE) AS total, COUNT(*) AS order_count
FROM inserts WHERE t IS NOT NULL GROUP BY 1, 2
