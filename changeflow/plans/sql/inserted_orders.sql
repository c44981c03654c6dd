SELECT topic, log_partition, log_offset, log_ts, id, customer_id, CAST(amount AS DOUBLE) AS amount, t AS ordered_at
FROM inserts
