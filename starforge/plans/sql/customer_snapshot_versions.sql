-- Versions of each customers file numbered by landing time (1 = first).
SELECT src_file, landed_at,
       dense_rank() OVER (PARTITION BY src_file ORDER BY landed_at) AS snapshot_no,
       count(*) OVER (PARTITION BY src_file) AS versions
FROM (SELECT DISTINCT src_file, landed_at FROM oltp_customers)
