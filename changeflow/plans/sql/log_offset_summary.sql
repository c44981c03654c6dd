SELECT topic, log_partition, COUNT(*) AS rows, COUNT(DISTINCT log_offset) AS records,
       COUNT(*) - COUNT(DISTINCT log_offset) AS repeated_rows,
       MIN(log_offset) AS min_offset, MAX(log_offset) AS max_offset,
       MAX(log_offset) - MIN(log_offset) + 1 - COUNT(DISTINCT log_offset) AS gaps,
       COUNT(DISTINCT CASE WHEN msg_value IS NULL THEN log_offset END) AS tombstones
FROM order_log GROUP BY 1, 2
