SELECT CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS log_day, topic, log_partition, log_offset, log_ts, ts_kind, msg_key, msg_value FROM o_recs
