-- Latest landed row of every product.
SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
       units_in_stock, units_on_order, reorder_level, discontinued, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) AS rn
      FROM oltp_products)
WHERE rn = 1
