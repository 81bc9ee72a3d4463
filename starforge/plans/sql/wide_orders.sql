-- Wide order rows: current orders left-joined to their current lines, the
-- shipper named by ship_via and the line's product (supplier and category
-- come from the product).
WITH cur_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_at DESC, customer_id DESC NULLS LAST, employee_id DESC NULLS LAST,
                 order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST,
                 ship_via DESC NULLS LAST, freight DESC NULLS LAST, ship_name DESC NULLS LAST,
                 ship_address DESC NULLS LAST, ship_city DESC NULLS LAST, ship_region DESC NULLS LAST,
                 ship_postal_code DESC NULLS LAST, ship_country DESC NULLS LAST) AS rn
    FROM oltp_orders) WHERE rn = 1),
cur_lines AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY order_id) AS latest FROM oltp_order_details)
  WHERE landed_at = latest),
cur_shippers AS (
  SELECT DISTINCT shipper_id FROM oltp_shippers),
cur_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) AS rn
    FROM oltp_products) WHERE rn = 1)
SELECT o.order_id, o.order_date, o.customer_id, o.employee_id, s.shipper_id, l.product_id,
       p.supplier_id, p.category_id, o.freight, o.shipped_date, l.unit_price, l.quantity,
       l.discount, p.unit_price AS list_price, p.units_in_stock, p.units_on_order
FROM cur_orders o
LEFT JOIN cur_lines l ON l.order_id = o.order_id
LEFT JOIN cur_shippers s ON s.shipper_id = o.ship_via
LEFT JOIN cur_products p ON p.product_id = l.product_id
