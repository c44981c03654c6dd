SELECT customer_id, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end, count(*) AS order_count, CAST(sum(amount) AS DOUBLE) AS total
FROM (
  SELECT *, sum(fresh) OVER (PARTITION BY customer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
    FROM inserts WHERE t IS NOT NULL
  )
)
GROUP BY customer_id, session
