SELECT CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS log_day,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN decodable THEN op ELSE 'undecodable' END AS kind,
       COUNT(*) AS records
FROM o_dec GROUP BY 1, 2
