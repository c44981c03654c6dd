, images AS (
  SELECT log_ts, json_extract(decode(msg_value), '$.after') AS image FROM o_dec WHERE decodable AND json_type(decode(msg_value), '$.after') = 'OBJECT'
),
fields AS (
  SELECT log_ts, image, unnest(json_keys(image)) AS field FROM images
),
kinds AS (
  SELECT log_ts, field, CASE json_type(image, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
  FROM fields
)
SELECT field, kind, count(*) AS records, min(log_ts) AS first_seen, max(log_ts) AS last_seen,
       (field IN ('id', 'customer_id', 'amount') AND kind IN ('number', 'null')) OR (field = 'ordered_at' AND kind IN ('string', 'null')) AS as_declared
FROM kinds GROUP BY field, kind
