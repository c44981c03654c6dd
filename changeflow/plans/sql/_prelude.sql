-- Shared definitions: distinct records, decoded envelopes, inserts, mirrors.
WITH
o_recs AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic, log_partition, log_offset ORDER BY log_ts) = 1
),
o_txt AS (
  SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s)
  FROM (SELECT *, try(decode(msg_value)) AS s FROM o_recs)
),
o_dec AS (
  SELECT topic, log_partition, log_offset, log_ts, msg_key, msg_value,
         CASE WHEN ok THEN json_extract_string(s, '$.op') END AS op,
         CASE WHEN ok AND json_type(s, '$.after.id') IN ('UBIGINT', 'BIGINT')
              THEN json_extract_string(s, '$.after.id')::BIGINT END AS id,
         CASE WHEN ok THEN coalesce(
              CASE WHEN json_type(s, '$.after.id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(s, '$.after.id')::BIGINT END,
              CASE WHEN json_type(s, '$.before.id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(s, '$.before.id')::BIGINT END) END AS key_id,
         CASE WHEN ok AND json_type(s, '$.after.customer_id') IN ('UBIGINT', 'BIGINT')
              THEN json_extract_string(s, '$.after.customer_id')::BIGINT END AS customer_id,
         CASE WHEN ok AND json_type(s, '$.after.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(s, '$.after.amount')::DECIMAL(18, 2) END AS amount,
         CASE WHEN ok THEN json_extract_string(s, '$.after.ordered_at') END AS ordered_at_raw,
         CASE WHEN ok AND json_type(s, '$.after.ordered_at') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(s, '$.after.ordered_at'),
                       '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
              THEN try_cast(json_extract_string(s, '$.after.ordered_at') AS TIMESTAMPTZ) END AS ordered_at,
         ok AS decodable
  FROM (
    SELECT *, coalesce(json_type(s) = 'OBJECT'
                       AND json_extract_string(s, '$.op') IS NOT NULL, false) AS ok
    FROM o_txt
  )
),
inserts AS (
  SELECT topic, log_partition, log_offset, log_ts, id, customer_id, amount, ordered_at AS t, msg_value
  FROM o_dec WHERE op = 'c'
),
o_changes AS (
  SELECT topic, log_partition, log_offset, log_ts, op, key_id AS id, customer_id, amount, ordered_at
  FROM o_dec WHERE decodable AND op IN ('r', 'c', 'u', 'd')
),
c_recs AS (
  SELECT * FROM customer_log
  QUALIFY row_number() OVER (PARTITION BY topic, log_partition, log_offset ORDER BY log_ts) = 1
),
c_txt AS (
  SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s)
  FROM (SELECT *, try(decode(msg_value)) AS s FROM c_recs)
),
c_dec AS (
  SELECT topic, log_partition, log_offset, log_ts,
         CASE WHEN ok THEN json_extract_string(s, '$.op') END AS op,
         CASE WHEN ok AND json_type(s, '$.after.id') IN ('UBIGINT', 'BIGINT')
              THEN json_extract_string(s, '$.after.id')::BIGINT END AS id,
         CASE WHEN ok THEN coalesce(
              CASE WHEN json_type(s, '$.after.id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(s, '$.after.id')::BIGINT END,
              CASE WHEN json_type(s, '$.before.id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(s, '$.before.id')::BIGINT END) END AS key_id,
         CASE WHEN ok THEN json_extract_string(s, '$.after.name') END AS name,
         CASE WHEN ok THEN json_extract_string(s, '$.after.email') END AS email,
         CASE WHEN ok AND json_type(s, '$.after.created_at') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(s, '$.after.created_at'),
                       '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
              THEN try_cast(json_extract_string(s, '$.after.created_at') AS TIMESTAMPTZ) END AS created_at,
         ok AS decodable
  FROM (
    SELECT *, coalesce(json_type(s) = 'OBJECT'
                       AND json_extract_string(s, '$.op') IS NOT NULL, false) AS ok
    FROM c_txt
  )
),
customers_now AS (
  SELECT key_id AS id, name, email, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM c_dec WHERE decodable AND op IN ('r', 'c', 'u', 'd')
  ) WHERE rn = 1 AND op <> 'd'
),
mirror AS (
  SELECT id, customer_id, amount, ordered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC, part DESC) AS rn FROM (
      SELECT id, 'r' AS op, customer_id, amount, ordered_at, -1::BIGINT AS pos, -1 AS part FROM order_snap_start
      UNION ALL
      SELECT id, op, customer_id, amount, ordered_at, log_offset, log_partition FROM o_changes
    )
  ) WHERE rn = 1 AND op <> 'd'
),
quarantined AS (
  SELECT * FROM (
  SELECT *, CASE
      WHEN msg_value IS NULL THEN NULL
      WHEN NOT coalesce(json_type(s) = 'OBJECT', false) THEN 'not_json'
      WHEN json_extract_string(s, '$.op') IS NULL THEN 'no_op'
      WHEN json_extract_string(s, '$.op') IN ('c', 'r', 'u')
           AND json_type(s, '$.after.ordered_at') IS NOT NULL AND json_type(s, '$.after.ordered_at') <> 'NULL'
           AND NOT coalesce(json_type(s, '$.after.ordered_at') = 'VARCHAR'
                AND regexp_matches(json_extract_string(s, '$.after.ordered_at'),
                    '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
                AND try_cast(json_extract_string(s, '$.after.ordered_at') AS TIMESTAMPTZ) IS NOT NULL, false)
           THEN 'bad_time'
      WHEN json_extract_string(s, '$.op') IN ('c', 'r', 'u')
           AND json_type(s, '$.after.amount') IS NOT NULL AND json_type(s, '$.after.amount') <> 'NULL'
           AND json_type(s, '$.after.amount') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN 'bad_amount'
    END AS reason
  FROM o_txt
) WHERE reason IS NOT NULL
)
