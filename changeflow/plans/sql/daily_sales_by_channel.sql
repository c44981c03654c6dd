SELECT CAST(i.t AT TIME ZONE 'UTC' AS DATE) AS order_day,
       CASE WHEN json_type(d.s, '$.after.channel') = 'VARCHAR' THEN json_extract_string(d.s, '$.after.channel') END AS channel,
       CAST(SUM(i.amount) AS DOUBLE) AS total_sales, COUNT(*) AS order_count
FROM inserts i JOIN o_txt d USING (topic, log_partition, log_offset)
WHERE i.t IS NOT NULL GROUP BY 1, 2
