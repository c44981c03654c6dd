SELECT topic, log_partition, log_offset, log_ts, reason FROM quarantined
