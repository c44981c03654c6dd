SELECT id, customer_id, CAST(amount AS DOUBLE) AS amount, ordered_at FROM mirror
