-- New customers numbered after the stored maximum, in customer_id order, NULL last.
SELECT n.*, (SELECT coalesce(max(id_dim_clientes), 0) FROM @include(stored_customers) AS s)
            + row_number() OVER (ORDER BY n.customer_id ASC NULLS LAST) AS id_dim_clientes
FROM @include(new_dimension_members) AS n
