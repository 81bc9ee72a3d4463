-- Tracked values that differ from the same member's value in the snapshot before.
WITH history AS (
  SELECT 'dim_produtos' AS dimension, product_id::VARCHAR AS natural_key, landed_at, v.column_name, v.new_value
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM oltp_products), LATERAL (VALUES ('product_name', product_name::VARCHAR), ('discontinued', discontinued::VARCHAR)) AS v(column_name, new_value)
  UNION ALL
  SELECT 'dim_categorias' AS dimension, category_id::VARCHAR AS natural_key, landed_at, v.column_name, v.new_value
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM oltp_categories), LATERAL (VALUES ('category_name', category_name::VARCHAR)) AS v(column_name, new_value)
  UNION ALL
  SELECT 'dim_entregadores' AS dimension, shipper_id::VARCHAR AS natural_key, landed_at, v.column_name, v.new_value
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM oltp_shippers), LATERAL (VALUES ('company_name_shipper', company_name::VARCHAR), ('phone_shipper', phone::VARCHAR)) AS v(column_name, new_value)
  UNION ALL
  SELECT 'dim_clientes' AS dimension, customer_id::VARCHAR AS natural_key, landed_at, v.column_name, v.new_value
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM oltp_customers), LATERAL (VALUES ('company_name', company_name::VARCHAR), ('contact_name', contact_name::VARCHAR), ('phone', phone::VARCHAR), ('fax', fax::VARCHAR)) AS v(column_name, new_value)
  UNION ALL
  SELECT 'dim_funcionarios' AS dimension, employee_id::VARCHAR AS natural_key, landed_at, v.column_name, v.new_value
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM oltp_employees), LATERAL (VALUES ('city', city::VARCHAR), ('region', region::VARCHAR), ('postal_code', postal_code::VARCHAR), ('country', country::VARCHAR)) AS v(column_name, new_value)
  UNION ALL
  SELECT 'dim_fornecedores' AS dimension, supplier_id::VARCHAR AS natural_key, landed_at, v.column_name, v.new_value
  FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM oltp_suppliers), LATERAL (VALUES ('city', city::VARCHAR), ('region', region::VARCHAR), ('postal_code', postal_code::VARCHAR), ('country', country::VARCHAR), ('phone', phone::VARCHAR), ('fax', fax::VARCHAR), ('contact_name', contact_name::VARCHAR), ('contact_title', contact_title::VARCHAR)) AS v(column_name, new_value)),
compared AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS version
  FROM history WINDOW w AS (PARTITION BY dimension, natural_key, column_name ORDER BY landed_at))
SELECT dimension, natural_key, landed_at AS refreshed_at, column_name, old_value, new_value
FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM new_value
