SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS order_day,
       CAST(SUM(amount) AS DOUBLE) AS total_sales, COUNT(*) AS order_count
FROM (
  SELECT * FROM inserts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_partition, log_offset) = 1
) GROUP BY 1
