-- Silver fact with natural keys swapped for surrogate keys (NULL matches the NULL member).
WITH c AS (SELECT *, row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS id_dim_clientes FROM @include(silver_customer_members) AS m),
     s AS (SELECT *, row_number() OVER (ORDER BY shipper_id ASC NULLS LAST) AS id_dim_entregadores FROM @include(silver_shipper_members) AS m),
     e AS (SELECT *, row_number() OVER (ORDER BY employee_id ASC NULLS LAST) AS id_dim_funcionarios FROM @include(silver_employee_members) AS m),
     u AS (SELECT *, row_number() OVER (ORDER BY supplier_id ASC NULLS LAST) AS id_dim_fornecedores FROM @include(silver_supplier_members) AS m),
     p AS (SELECT *, row_number() OVER (ORDER BY product_id ASC NULLS LAST) AS id_dim_produto FROM @include(silver_product_members) AS m),
     k AS (SELECT *, row_number() OVER (ORDER BY category_id ASC NULLS LAST) AS id_dim_categorias FROM @include(silver_category_members) AS m)
SELECT f.order_id, f.order_date, f.shipped_date, f.freight, f.unit_price, f.quantity, f.discount,
       f.units_in_stock, f.units_on_order, c.id_dim_clientes, s.id_dim_entregadores,
       e.id_dim_funcionarios, u.id_dim_fornecedores, p.id_dim_produto, k.id_dim_categorias
FROM @include(silver_order_fact) AS f
JOIN c ON c.customer_id IS NOT DISTINCT FROM f.customer_id
JOIN s ON s.shipper_id IS NOT DISTINCT FROM f.shipper_id
JOIN e ON e.employee_id IS NOT DISTINCT FROM f.employee_id
JOIN u ON u.supplier_id IS NOT DISTINCT FROM f.supplier_id
JOIN p ON p.product_id IS NOT DISTINCT FROM f.product_id
JOIN k ON k.category_id IS NOT DISTINCT FROM f.category_id
