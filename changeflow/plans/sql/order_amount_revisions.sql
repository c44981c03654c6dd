SELECT log_partition, log_offset, id, log_ts, CAST(old_amount AS DOUBLE) AS old_amount,
       CAST(amount AS DOUBLE) AS new_amount, CAST(amount - old_amount AS DOUBLE) AS delta
FROM (
  SELECT c.*, (SELECT p.amount FROM o_changes p
               WHERE p.id = c.id AND p.op IN ('r', 'c', 'u') AND p.log_offset < c.log_offset
               ORDER BY p.log_offset DESC LIMIT 1) AS old_amount
  FROM o_changes c WHERE c.op = 'u'
)
