-- Order dates that have orders before the corrected headers and none after.
WITH after_orders AS (
  SELECT order_id, order_date, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC, customer_id DESC NULLS LAST, employee_id DESC NULLS LAST,
               order_date DESC NULLS LAST) AS choice
  FROM (SELECT * FROM oltp_orders UNION ALL BY NAME SELECT * FROM oltp_order_redates))
SELECT order_date, count(*) AS stored_rows
FROM @include(wide_orders) AS w
WHERE NOT EXISTS (
  SELECT 1 FROM after_orders a WHERE choice = 1 AND a.order_date IS NOT DISTINCT FROM w.order_date)
GROUP BY order_date
