, people AS (
  SELECT d.*, json_extract_string(decode(r.msg_key), '$.id')::BIGINT AS customer_id FROM c_dec d JOIN c_recs r USING (topic, log_partition, log_offset)
  WHERE d.decodable AND d.op IN ('r', 'c', 'u', 'd')
), signups AS (
  SELECT customer_id, arg_min(log_ts, log_offset) AS signed_up_at FROM people WHERE op = 'c' GROUP BY 1
), due AS (
  SELECT *, signed_up_at + INTERVAL 24 HOUR AS due_at FROM signups WHERE signed_up_at + INTERVAL 24 HOUR <= (SELECT MAX(log_ts) FROM order_log)
)
SELECT customer_id, signed_up_at, due_at, name, email
FROM (SELECT d.*, p.op, p.name, p.email, row_number() OVER (PARTITION BY customer_id ORDER BY p.log_offset DESC) AS rn
      FROM due d JOIN people p USING (customer_id) WHERE p.log_ts <= d.due_at)
WHERE rn = 1 AND op <> 'd'
  AND customer_id NOT IN (SELECT d.customer_id FROM due d JOIN inserts i USING (customer_id) WHERE i.log_ts >= d.signed_up_at AND i.log_ts < d.due_at)
