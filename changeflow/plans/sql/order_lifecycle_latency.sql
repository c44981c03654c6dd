, keyed AS (
  SELECT CAST(json_extract_string(decode(msg_key), '$.id') AS BIGINT) AS order_id, op, log_offset, log_ts FROM o_dec WHERE decodable
),
first_insert AS (
  SELECT order_id, min(log_offset) AS at_offset, arg_min(log_ts, log_offset) AS inserted_at FROM keyed WHERE op = 'c' GROUP BY order_id
),
spans AS (
  SELECT f.order_id, any_value(f.inserted_at) AS inserted_at,
         arg_min(epoch_us(k.log_ts) - epoch_us(f.inserted_at), k.log_offset) FILTER (k.op = 'u') / 1e6 AS until_update,
         arg_min(epoch_us(k.log_ts) - epoch_us(f.inserted_at), k.log_offset) FILTER (k.op = 'd') / 1e6 AS until_delete
  FROM first_insert f LEFT JOIN keyed k ON k.order_id = f.order_id AND k.log_offset > f.at_offset
  GROUP BY f.order_id
)
SELECT CAST(inserted_at AT TIME ZONE 'UTC' AS DATE) AS log_day, count(*) AS inserted, count(until_update) AS updated, count(until_delete) AS deleted,
       median(until_update) AS median_update_seconds, median(until_delete) AS median_delete_seconds
FROM spans GROUP BY 1
