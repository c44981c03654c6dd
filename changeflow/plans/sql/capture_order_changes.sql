SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       COALESCE(n.id, o.id) AS id, n.customer_id, CAST(n.amount AS DOUBLE) AS amount, n.ordered_at
FROM order_snap_start o FULL OUTER JOIN order_snap_end n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.customer_id IS DISTINCT FROM n.customer_id
   OR o.amount IS DISTINCT FROM n.amount
   OR o.ordered_at IS DISTINCT FROM n.ordered_at
