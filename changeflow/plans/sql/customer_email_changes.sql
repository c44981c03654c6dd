SELECT id, log_partition, log_offset, log_ts, struct_extract(prev, 'e') AS old_email, email AS new_email FROM (
  SELECT *,
         last(CASE WHEN op IN ('r', 'c', 'u') THEN {'e': email} END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY log_offset, log_partition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM (SELECT * EXCLUDE (id), key_id AS id FROM c_dec WHERE decodable AND op IN ('r', 'c', 'u', 'd'))
) WHERE op = 'u' AND prev IS NOT NULL AND struct_extract(prev, 'e') IS DISTINCT FROM email
