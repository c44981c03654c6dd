SELECT topic, log_partition, log_offset, id, customer_id FROM inserts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers_now)
