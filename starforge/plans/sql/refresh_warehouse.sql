-- Row counts of every table a refresh of an empty warehouse produces.
SELECT 'fato_pedidos' AS table_name, count(*) AS row_count FROM @include(silver_order_fact) AS t
UNION ALL SELECT 'dim_clientes', count(*) FROM @include(silver_customer_members) AS t
UNION ALL SELECT 'dim_entregadores', count(*) FROM @include(silver_shipper_members) AS t
UNION ALL SELECT 'dim_funcionarios', count(*) FROM @include(silver_employee_members) AS t
UNION ALL SELECT 'dim_fornecedores', count(*) FROM @include(silver_supplier_members) AS t
UNION ALL SELECT 'dim_produtos', count(*) FROM @include(silver_product_members) AS t
UNION ALL SELECT 'dim_categorias', count(*) FROM @include(silver_category_members) AS t
UNION ALL SELECT 'dim_calendario', count(*) FROM @include(refresh_calendar_view) AS t
UNION ALL SELECT 'export', count(*) FROM @include(silver_order_fact) AS t
