SELECT msg_key, msg_value, topic, log_partition, log_offset, log_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, log_partition, msg_key ORDER BY log_offset DESC) AS rn FROM customer_log
) WHERE rn = 1 AND msg_value IS NOT NULL
