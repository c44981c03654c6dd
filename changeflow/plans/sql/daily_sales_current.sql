SELECT CAST(ordered_at AT TIME ZONE 'UTC' AS DATE) AS order_day,
       CAST(SUM(amount) AS DOUBLE) AS total_sales, COUNT(*) AS order_count
FROM mirror GROUP BY 1
