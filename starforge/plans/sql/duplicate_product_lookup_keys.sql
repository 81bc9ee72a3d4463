-- Product ids occurring more than once when database and feed products are stacked.
WITH s AS (
  SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
         units_in_stock, units_on_order, reorder_level, discontinued FROM @include(current_products) AS c
  UNION ALL
  SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
         units_in_stock, units_on_order, reorder_level, discontinued FROM @include(parse_feed_lines) AS f)
SELECT product_id, count(*) AS occurrences,
       count(DISTINCT (product_name, supplier_id, category_id, quantity_per_unit, unit_price,
                       units_in_stock, units_on_order, reorder_level, discontinued)) AS distinct_versions
FROM s GROUP BY product_id HAVING count(*) >= 2
