, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', ordered_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM o_dec WHERE op IN ('c', 'r') AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, count(*) AS active_customers,
       (SELECT count(*) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS cohort_customers
FROM active JOIN cohorts USING (customer_id)
GROUP BY cohort_week, week
