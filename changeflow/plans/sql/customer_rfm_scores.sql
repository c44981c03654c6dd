SELECT customer_id, last_at, order_count, CAST(total AS DOUBLE) AS total,
       1 + 5 * (rank() OVER (ORDER BY last_at NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total NULLS FIRST) - 1) // count(*) OVER () AS spend_score
FROM (SELECT customer_id, MAX(ordered_at) AS last_at, COUNT(*) AS order_count, SUM(amount) AS total FROM mirror WHERE customer_id IS NOT NULL GROUP BY 1)
