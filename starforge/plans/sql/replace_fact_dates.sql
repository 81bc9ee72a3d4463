-- Stored (pre-cutoff) fact rows of untouched dates plus every batch row.
WITH stored AS (
  SELECT order_id, order_date, customer_id, employee_id, shipper_id, product_id, supplier_id,
         category_id, shipped_date, freight, unit_price, quantity, discount, units_in_stock,
         units_on_order, TIMESTAMP '2024-07-01 00:00:00' AS dtCarga
  FROM @include(wide_orders_before_cutoff) AS w),
batch AS (SELECT *, TIMESTAMP '2025-12-01 00:00:00' AS dtCarga FROM @include(cutoff_batch_fact) AS b)
SELECT * FROM stored
WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.order_date IS NOT DISTINCT FROM stored.order_date)
UNION ALL
SELECT * FROM batch
