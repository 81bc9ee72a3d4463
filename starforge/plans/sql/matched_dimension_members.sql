-- Latest-snapshot customers already stored, with their stored key.
SELECT b.*, s.id_dim_clientes
FROM @include(customer_latest_snapshot) AS b
JOIN @include(stored_customers) AS s ON s.customer_id IS NOT DISTINCT FROM b.customer_id
