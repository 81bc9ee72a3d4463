-- Current order lines whose order id never landed in a header file.
SELECT order_id, product_id, unit_price, quantity, discount, src_file, landed_at
FROM (SELECT *, max(landed_at) OVER (PARTITION BY order_id) AS latest FROM oltp_order_details)
WHERE landed_at = latest AND order_id NOT IN (SELECT order_id FROM oltp_orders)
