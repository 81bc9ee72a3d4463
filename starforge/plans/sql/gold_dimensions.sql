-- Each silver member table numbered 1..N by natural key, NULL last.
SELECT 'dim_clientes' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS surrogate_key
FROM @include(silver_customer_members) AS m
UNION ALL
SELECT 'dim_entregadores', CAST(shipper_id AS VARCHAR), row_number() OVER (ORDER BY shipper_id ASC NULLS LAST)
FROM @include(silver_shipper_members) AS m
UNION ALL
SELECT 'dim_funcionarios', CAST(employee_id AS VARCHAR), row_number() OVER (ORDER BY employee_id ASC NULLS LAST)
FROM @include(silver_employee_members) AS m
UNION ALL
SELECT 'dim_fornecedores', CAST(supplier_id AS VARCHAR), row_number() OVER (ORDER BY supplier_id ASC NULLS LAST)
FROM @include(silver_supplier_members) AS m
UNION ALL
SELECT 'dim_produtos', CAST(product_id AS VARCHAR), row_number() OVER (ORDER BY product_id ASC NULLS LAST)
FROM @include(silver_product_members) AS m
UNION ALL
SELECT 'dim_categorias', CAST(category_id AS VARCHAR), row_number() OVER (ORDER BY category_id ASC NULLS LAST)
FROM @include(silver_category_members) AS m
