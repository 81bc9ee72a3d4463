-- Gold fact left-joined to every dimension by surrogate key, attributes prefixed.
WITH c AS (SELECT *, row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS sk FROM @include(silver_customer_members) AS m),
     s AS (SELECT *, row_number() OVER (ORDER BY shipper_id ASC NULLS LAST) AS sk FROM @include(silver_shipper_members) AS m),
     e AS (SELECT *, row_number() OVER (ORDER BY employee_id ASC NULLS LAST) AS sk FROM @include(silver_employee_members) AS m),
     u AS (SELECT *, row_number() OVER (ORDER BY supplier_id ASC NULLS LAST) AS sk FROM @include(silver_supplier_members) AS m),
     p AS (SELECT *, row_number() OVER (ORDER BY product_id ASC NULLS LAST) AS sk FROM @include(silver_product_members) AS m),
     k AS (SELECT *, row_number() OVER (ORDER BY category_id ASC NULLS LAST) AS sk FROM @include(silver_category_members) AS m)
SELECT f.*,
       c.company_name AS dim_clientes_company_name, c.contact_name AS dim_clientes_contact_name,
       c.phone AS dim_clientes_phone, c.fax AS dim_clientes_fax, c.city AS dim_clientes_city,
       p.product_name AS dim_produtos_product_name, p.discontinued AS dim_produtos_discontinued,
       p.list_price AS dim_produtos_list_price,
       u.company_name AS dim_fornecedores_company_name, u.contact_name AS dim_fornecedores_contact_name,
       u.contact_title AS dim_fornecedores_contact_title, u.city AS dim_fornecedores_city,
       u.region AS dim_fornecedores_region, u.postal_code AS dim_fornecedores_postal_code,
       u.country AS dim_fornecedores_country, u.phone AS dim_fornecedores_phone, u.fax AS dim_fornecedores_fax,
       e.first_name AS dim_funcionarios_first_name, e.last_name AS dim_funcionarios_last_name,
       e.city AS dim_funcionarios_city, e.region AS dim_funcionarios_region,
       e.postal_code AS dim_funcionarios_postal_code, e.country AS dim_funcionarios_country,
       e.full_name AS dim_funcionarios_full_name,
       s.company_name_shipper AS dim_entregadores_company_name_shipper,
       s.phone_shipper AS dim_entregadores_phone_shipper,
       k.category_name AS dim_categorias_category_name
FROM @include(load_gold_fact) AS f
LEFT JOIN c ON c.sk = f.id_dim_clientes
LEFT JOIN p ON p.sk = f.id_dim_produto
LEFT JOIN u ON u.sk = f.id_dim_fornecedores
LEFT JOIN e ON e.sk = f.id_dim_funcionarios
LEFT JOIN s ON s.sk = f.id_dim_entregadores
LEFT JOIN k ON k.sk = f.id_dim_categorias
