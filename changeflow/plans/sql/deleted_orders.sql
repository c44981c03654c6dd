SELECT d.id, d.log_ts AS deleted_at,
       (SELECT p.customer_id FROM o_changes p WHERE p.id = d.id AND p.op IN ('r', 'c', 'u') AND p.log_offset < d.log_offset
        ORDER BY p.log_offset DESC LIMIT 1) AS last_customer_id,
       (SELECT CAST(p.amount AS DOUBLE) FROM o_changes p WHERE p.id = d.id AND p.op IN ('r', 'c', 'u') AND p.log_offset < d.log_offset
        ORDER BY p.log_offset DESC LIMIT 1) AS last_amount
FROM (
  SELECT * FROM o_changes WHERE op = 'd'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC) = 1
) d
