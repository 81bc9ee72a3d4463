-- Silver member text values with a character above U+00FF.
WITH c AS (SELECT * FROM @include(silver_customer_members) AS m),
     s AS (SELECT * FROM @include(silver_shipper_members) AS m),
     e AS (SELECT * FROM @include(silver_employee_members) AS m),
     u AS (SELECT * FROM @include(silver_supplier_members) AS m),
     p AS (SELECT * FROM @include(silver_product_members) AS m),
     k AS (SELECT * FROM @include(silver_category_members) AS m),
     long AS (
  SELECT 'dim_clientes' AS table_name, CAST(k AS VARCHAR) AS natural_key, column_name, value
  FROM (UNPIVOT (SELECT customer_id AS k, * FROM c) ON customer_id, company_name, contact_name, phone, fax, city INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'dim_entregadores', CAST(shipper_id AS VARCHAR), column_name, value
  FROM (UNPIVOT s ON company_name_shipper, phone_shipper INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'dim_funcionarios', CAST(employee_id AS VARCHAR), column_name, value
  FROM (UNPIVOT e ON first_name, last_name, city, region, postal_code, country, full_name INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'dim_fornecedores', CAST(supplier_id AS VARCHAR), column_name, value
  FROM (UNPIVOT u ON company_name, contact_name, contact_title, city, region, postal_code, country, phone, fax INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'dim_produtos', CAST(product_id AS VARCHAR), column_name, value
  FROM (UNPIVOT p ON product_name INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'dim_categorias', CAST(category_id AS VARCHAR), column_name, value
  FROM (UNPIVOT k ON category_name INTO NAME column_name VALUE value))
SELECT * FROM long WHERE regexp_matches(value, '[^\x{00}-\x{FF}]')
