, states AS (
  SELECT id, -1::BIGINT AS pos, NULL::TIMESTAMPTZ AS log_ts, coalesce(amount, 0)::DECIMAL(18, 2) AS v FROM order_snap_start
  UNION ALL
  SELECT id, log_offset, log_ts, CASE WHEN op <> 'd' THEN coalesce(amount, 0) END FROM o_changes
), moves AS (
  SELECT CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS log_day, v, lag(v) OVER (PARTITION BY id ORDER BY pos) AS found FROM states
), per_day AS (
  SELECT log_day, SUM(CASE WHEN found IS NULL THEN v END) AS added, SUM(v - found) AS revised, SUM(CASE WHEN v IS NULL THEN found END) AS removed
  FROM moves WHERE log_day IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(log_ts) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(log_ts) AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS DATE) AS log_day
  FROM order_log
), filled AS (
  SELECT log_day, coalesce(added, 0) AS added, coalesce(revised, 0) AS revised, coalesce(removed, 0) AS removed FROM days LEFT JOIN per_day USING (log_day)
), closed AS (
  SELECT *, (SELECT coalesce(SUM(v), 0) FROM states WHERE pos = -1) + SUM(added + revised - removed) OVER (ORDER BY log_day) AS closing FROM filled
)
SELECT log_day, CAST(closing - added - revised + removed AS DOUBLE) AS opening_value, CAST(added AS DOUBLE) AS added, CAST(revised AS DOUBLE) AS revised,
       CAST(removed AS DOUBLE) AS removed, CAST(closing AS DOUBLE) AS closing_value
FROM closed
