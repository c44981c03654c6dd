SELECT topic, log_partition, log_offset, log_ts, op, id, name, email, created_at FROM c_dec
