SELECT topic, log_partition, log_offset, log_ts, decode(msg_key) AS msg_key, op, id, customer_id,
       CAST(amount AS DOUBLE) AS amount, ordered_at_raw, ordered_at
FROM o_dec
