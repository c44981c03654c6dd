SELECT id, customer_id, CAST(amount AS DOUBLE) AS amount, ordered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC, part DESC) AS rn FROM (
    SELECT id, 'r' AS op, customer_id, amount, ordered_at, -1::BIGINT AS pos, -1 AS part FROM order_snap_start
    UNION ALL
    SELECT id, op, customer_id, amount, ordered_at, log_offset, log_partition FROM o_changes
    WHERE log_ts <= TIMESTAMPTZ '2026-05-16 00:00:00+00'
  )
) WHERE rn = 1 AND op <> 'd'
