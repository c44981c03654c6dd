SELECT CAST(t AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS order_day,
       CAST(SUM(amount) AS DOUBLE) AS total_sales, COUNT(*) AS order_count
FROM inserts GROUP BY 1
