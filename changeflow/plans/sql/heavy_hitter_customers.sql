SELECT customer_id, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM inserts WHERE customer_id IS NOT NULL GROUP BY 1
QUALIFY share >= 0.01
