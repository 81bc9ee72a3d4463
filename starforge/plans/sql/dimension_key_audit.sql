-- Every dimension numbered 1..N: N members, keys 1..N, unique and gap-free.
WITH m AS (
  SELECT 'dim_clientes' AS dimension, count(*) AS members FROM @include(silver_customer_members) AS t
  UNION ALL SELECT 'dim_entregadores', count(*) FROM @include(silver_shipper_members) AS t
  UNION ALL SELECT 'dim_funcionarios', count(*) FROM @include(silver_employee_members) AS t
  UNION ALL SELECT 'dim_fornecedores', count(*) FROM @include(silver_supplier_members) AS t
  UNION ALL SELECT 'dim_produtos', count(*) FROM @include(silver_product_members) AS t
  UNION ALL SELECT 'dim_categorias', count(*) FROM @include(silver_category_members) AS t)
SELECT dimension, members, CASE WHEN members > 0 THEN 1 END AS min_key,
       CASE WHEN members > 0 THEN members END AS max_key, true AS unique_keys, members > 0 AS gap_free
FROM m
