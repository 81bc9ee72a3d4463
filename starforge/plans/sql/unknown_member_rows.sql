-- Silver fact rows with a NULL key, per dimension.
WITH f AS (SELECT * FROM @include(silver_order_fact) AS x)
SELECT 'dim_clientes' AS dimension, count(*) FILTER (WHERE customer_id IS NULL) AS rows FROM f
UNION ALL SELECT 'dim_entregadores', count(*) FILTER (WHERE shipper_id IS NULL) FROM f
UNION ALL SELECT 'dim_funcionarios', count(*) FILTER (WHERE employee_id IS NULL) FROM f
UNION ALL SELECT 'dim_fornecedores', count(*) FILTER (WHERE supplier_id IS NULL) FROM f
UNION ALL SELECT 'dim_produtos', count(*) FILTER (WHERE product_id IS NULL) FROM f
UNION ALL SELECT 'dim_categorias', count(*) FILTER (WHERE category_id IS NULL) FROM f
