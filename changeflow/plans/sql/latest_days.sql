SELECT * FROM (
  SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS order_day,
         CAST(SUM(amount) AS DOUBLE) AS total_sales, COUNT(*) AS order_count
  FROM inserts GROUP BY 1
) ORDER BY order_day DESC NULLS LAST LIMIT 10
