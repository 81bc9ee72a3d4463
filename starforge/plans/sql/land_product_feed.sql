-- Typed product rows of the feed lines that parse.
SELECT file_path, line_no, product_id, product_name, supplier_id, category_id, quantity_per_unit,
       unit_price, units_in_stock, units_on_order, reorder_level, discontinued
FROM @include(feed_parsed_lines) AS p WHERE ok
