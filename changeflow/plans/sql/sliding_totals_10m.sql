SELECT date_trunc('minute', t) - to_minutes(k) AS window_start,
       date_trunc('minute', t) - to_minutes(k) + INTERVAL 10 MINUTE AS window_end,
       customer_id, CAST(SUM(amount) AS DOUBLE) AS total
FROM inserts, range(10) r(k) WHERE t IS NOT NULL GROUP BY 1, 2, 3
