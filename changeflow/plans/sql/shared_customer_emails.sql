SELECT lower(trim(email)) AS email_norm, COUNT(*) AS customers, MIN(id) AS first_id
FROM customer_snap WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
