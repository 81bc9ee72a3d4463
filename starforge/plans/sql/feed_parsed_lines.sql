-- Every non-empty data line split on ';' (quoted fields may hold ';' and doubled
-- quotes), aligned to its file's header by name, with validity flags.
WITH split AS (
  SELECT file_path, line_no, line,
         list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                     WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:length(f) - 1], '""', '"')
                     ELSE f END) AS fields
  FROM product_feed_lines),
hdr AS (SELECT file_path, fields AS header FROM split WHERE line_no = 1),
d AS (
  SELECT s.file_path, s.line_no, s.line, s.fields, h.header, len(s.fields) = len(h.header) AS count_ok
  FROM split s JOIN hdr h USING (file_path)
  WHERE s.line_no > 1 AND s.line <> ''),
v AS (
  SELECT *,
    CASE WHEN count_ok AND list_position(header, 'product_id') > 0 THEN fields[list_position(header, 'product_id')] END AS t_product_id,
    CASE WHEN count_ok AND list_position(header, 'product_name') > 0 THEN fields[list_position(header, 'product_name')] END AS t_product_name,
    CASE WHEN count_ok AND list_position(header, 'supplier_id') > 0 THEN fields[list_position(header, 'supplier_id')] END AS t_supplier_id,
    CASE WHEN count_ok AND list_position(header, 'category_id') > 0 THEN fields[list_position(header, 'category_id')] END AS t_category_id,
    CASE WHEN count_ok AND list_position(header, 'quantity_per_unit') > 0 THEN fields[list_position(header, 'quantity_per_unit')] END AS t_quantity_per_unit,
    CASE WHEN count_ok AND list_position(header, 'unit_price') > 0 THEN fields[list_position(header, 'unit_price')] END AS t_unit_price,
    CASE WHEN count_ok AND list_position(header, 'units_in_stock') > 0 THEN fields[list_position(header, 'units_in_stock')] END AS t_units_in_stock,
    CASE WHEN count_ok AND list_position(header, 'units_on_order') > 0 THEN fields[list_position(header, 'units_on_order')] END AS t_units_on_order,
    CASE WHEN count_ok AND list_position(header, 'reorder_level') > 0 THEN fields[list_position(header, 'reorder_level')] END AS t_reorder_level,
    CASE WHEN count_ok AND list_position(header, 'discontinued') > 0 THEN fields[list_position(header, 'discontinued')] END AS t_discontinued
  FROM d)
SELECT file_path, line_no, line, count_ok,
  count_ok
  AND (t_product_id IS NULL OR (regexp_full_match(t_product_id, '[+-]?[0-9]+') AND TRY_CAST(t_product_id AS BIGINT) IS NOT NULL))
  AND (t_supplier_id IS NULL OR (regexp_full_match(t_supplier_id, '[+-]?[0-9]+') AND TRY_CAST(t_supplier_id AS BIGINT) IS NOT NULL))
  AND (t_category_id IS NULL OR (regexp_full_match(t_category_id, '[+-]?[0-9]+') AND TRY_CAST(t_category_id AS BIGINT) IS NOT NULL))
  AND (t_unit_price IS NULL OR (regexp_full_match(t_unit_price, '[0-9]+([.][0-9]{0,2})?') AND TRY_CAST(t_unit_price AS DECIMAL(18,2)) IS NOT NULL))
  AND (t_units_in_stock IS NULL OR (regexp_full_match(t_units_in_stock, '[+-]?[0-9]+') AND TRY_CAST(t_units_in_stock AS INT) IS NOT NULL))
  AND (t_units_on_order IS NULL OR (regexp_full_match(t_units_on_order, '[+-]?[0-9]+') AND TRY_CAST(t_units_on_order AS INT) IS NOT NULL))
  AND (t_reorder_level IS NULL OR (regexp_full_match(t_reorder_level, '[+-]?[0-9]+') AND TRY_CAST(t_reorder_level AS INT) IS NOT NULL))
  AND (t_discontinued IS NULL OR (regexp_full_match(t_discontinued, '[+-]?[0-9]+') AND TRY_CAST(t_discontinued AS INT) IS NOT NULL))
  AS ok,
  TRY_CAST(t_product_id AS BIGINT) AS product_id, t_product_name AS product_name,
  TRY_CAST(t_supplier_id AS BIGINT) AS supplier_id, TRY_CAST(t_category_id AS BIGINT) AS category_id,
  t_quantity_per_unit AS quantity_per_unit, TRY_CAST(t_unit_price AS DECIMAL(18,2)) AS unit_price,
  TRY_CAST(t_units_in_stock AS INT) AS units_in_stock, TRY_CAST(t_units_on_order AS INT) AS units_on_order,
  TRY_CAST(t_reorder_level AS INT) AS reorder_level, TRY_CAST(t_discontinued AS INT) AS discontinued
FROM v
