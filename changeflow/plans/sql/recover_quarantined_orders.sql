SELECT topic, log_partition, log_offset, reason, op, id, customer_id, amount, ordered_at,
       op IS NOT NULL AND (op NOT IN ('c', 'r', 'u') OR ((amount IS NOT NULL OR coalesce(amount_kind, 'NULL') = 'NULL')
                                                        AND (ordered_at IS NOT NULL OR coalesce(time_kind, 'NULL') = 'NULL'))) AS repaired
FROM (
  SELECT *, json_extract_string(e, '$.op') AS op, try(json_extract_string(decode(msg_key), '$.id'))::BIGINT AS id,
         CASE WHEN json_type(e, '$.after.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(e, '$.after.customer_id')::BIGINT END AS customer_id,
         CASE WHEN amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR regexp_matches(json_extract_string(e, '$.after.amount'), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
              THEN json_extract_string(e, '$.after.amount')::DOUBLE END AS amount,
         CASE WHEN time_kind IN ('UBIGINT', 'BIGINT') THEN make_timestamptz(json_extract_string(e, '$.after.ordered_at')::BIGINT)
              WHEN regexp_matches(json_extract_string(e, '$.after.ordered_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
              THEN try_cast(json_extract_string(e, '$.after.ordered_at') AS TIMESTAMPTZ) END AS ordered_at
  FROM (
    SELECT *, json_type(e, '$.after.amount') AS amount_kind, json_type(e, '$.after.ordered_at') AS time_kind
    FROM (SELECT *, CASE WHEN reason = 'no_op' AND json_type(s, '$.payload') = 'OBJECT' THEN json_extract(s, '$.payload') ELSE s::JSON END AS e FROM quarantined)
  )
)
