-- Feed rows whose fields differ from the database's latest product row.
WITH j AS (
  SELECT f.product_id, f.file_path, f.line_no,
    list_filter([
      CASE WHEN d.product_name IS DISTINCT FROM f.product_name THEN 'product_name' END,
      CASE WHEN d.supplier_id IS DISTINCT FROM f.supplier_id THEN 'supplier_id' END,
      CASE WHEN d.category_id IS DISTINCT FROM f.category_id THEN 'category_id' END,
      CASE WHEN d.quantity_per_unit IS DISTINCT FROM f.quantity_per_unit THEN 'quantity_per_unit' END,
      CASE WHEN d.unit_price IS DISTINCT FROM f.unit_price THEN 'unit_price' END,
      CASE WHEN d.units_in_stock IS DISTINCT FROM f.units_in_stock THEN 'units_in_stock' END,
      CASE WHEN d.units_on_order IS DISTINCT FROM f.units_on_order THEN 'units_on_order' END,
      CASE WHEN d.reorder_level IS DISTINCT FROM f.reorder_level THEN 'reorder_level' END,
      CASE WHEN d.discontinued IS DISTINCT FROM f.discontinued THEN 'discontinued' END], lambda x: x IS NOT NULL) AS differing
  FROM @include(parse_feed_lines) AS f JOIN @include(current_products) AS d USING (product_id))
SELECT product_id, file_path, line_no, differing FROM j WHERE len(differing) > 0
