SELECT id, COUNT(*) AS insert_records, MIN(log_ts) AS first_log_ts, MAX(log_ts) AS last_log_ts,
       COUNT(DISTINCT msg_value) = 1 AS same_value
FROM inserts GROUP BY 1 HAVING COUNT(*) > 1
