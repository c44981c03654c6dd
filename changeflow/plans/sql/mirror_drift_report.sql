SELECT COALESCE(m.id, s.id) AS id,
       CASE WHEN m.id IS NULL THEN 'missing_in_mirror'
            WHEN s.id IS NULL THEN 'missing_in_snapshot'
            ELSE 'differs' END AS issue
FROM mirror m FULL OUTER JOIN order_snap_end s ON m.id = s.id
WHERE m.id IS NULL OR s.id IS NULL
   OR m.customer_id IS DISTINCT FROM s.customer_id
   OR CAST(m.amount AS DECIMAL(18, 2)) IS DISTINCT FROM CAST(s.amount AS DECIMAL(18, 2))
   OR m.ordered_at IS DISTINCT FROM s.ordered_at
