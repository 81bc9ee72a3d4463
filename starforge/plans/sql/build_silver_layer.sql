-- Silver order fact: every wide row with natural keys, carried columns and measures.
SELECT order_id, order_date, customer_id, employee_id, shipper_id, product_id, supplier_id,
       category_id, shipped_date, freight, unit_price, quantity, discount, units_in_stock,
       units_on_order
FROM @include(wide_orders) AS w
