SELECT date_trunc('hour', t AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       CAST(SUM(amount) AS DOUBLE) AS total_sales, COUNT(*) AS order_count
FROM inserts WHERE t IS NOT NULL GROUP BY 1
