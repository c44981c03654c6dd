SELECT msg_key, msg_value, topic, log_partition, log_offset, log_ts FROM o_recs
WHERE log_ts >= (SELECT MAX(log_ts) FROM order_log) - INTERVAL 1 HOUR
