-- Rows beyond the first of each group of exact repeats, per table and file version.
SELECT 'oltp_orders' AS table_name, src_file, landed_at, sum(n - 1) AS extra_rows
FROM (SELECT *, count(*) AS n FROM oltp_orders GROUP BY ALL HAVING count(*) > 1)
GROUP BY src_file, landed_at
UNION ALL
SELECT 'oltp_order_details', src_file, landed_at, sum(n - 1)
FROM (SELECT *, count(*) AS n FROM oltp_order_details GROUP BY ALL HAVING count(*) > 1)
GROUP BY src_file, landed_at
