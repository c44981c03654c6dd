, people AS (
  SELECT CAST(json_extract_string(decode(r.msg_key), '$.id') AS BIGINT) AS customer, d.log_offset, d.log_ts, d.op,
         CASE WHEN d.op <> 'd' THEN d.name END AS name, CASE WHEN d.op <> 'd' THEN d.email END AS email
  FROM c_dec d JOIN c_recs r USING (topic, log_partition, log_offset) WHERE d.decodable
),
then_known AS (
  SELECT i.topic, i.log_partition, i.log_offset, max(p.log_offset) AS version
  FROM inserts i JOIN people p ON p.customer = i.customer_id AND p.log_ts <= i.log_ts GROUP BY ALL
),
first_known AS (SELECT customer, min(log_offset) AS version FROM people WHERE op IN ('r', 'c', 'u') GROUP BY customer)
SELECT i.topic, i.log_partition, i.log_offset, i.log_ts, i.id, i.customer_id, CAST(i.amount AS DOUBLE) AS amount, i.t AS ordered_at, p.name AS customer_name, p.email AS customer_email
FROM inserts i
LEFT JOIN then_known k ON k.topic = i.topic AND k.log_partition = i.log_partition AND k.log_offset = i.log_offset
LEFT JOIN first_known f ON f.customer = i.customer_id
LEFT JOIN people p ON p.customer = i.customer_id AND p.log_offset = coalesce(k.version, f.version)
