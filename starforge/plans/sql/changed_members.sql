-- Matched customers and whether a tracked attribute differs null-safely.
SELECT b.customer_id, s.id_dim_clientes,
       (s.company_name IS DISTINCT FROM b.company_name OR s.contact_name IS DISTINCT FROM b.contact_name
        OR s.phone IS DISTINCT FROM b.phone OR s.fax IS DISTINCT FROM b.fax) AS changed
FROM @include(customer_latest_snapshot) AS b
JOIN @include(stored_customers) AS s ON s.customer_id IS NOT DISTINCT FROM b.customer_id
