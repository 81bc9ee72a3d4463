-- Current order lines: per order_id every line row of its latest landing.
SELECT order_id, product_id, unit_price, quantity, discount, landed_at
FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY order_id) AS latest
  FROM oltp_order_details)
WHERE landed_at = latest
