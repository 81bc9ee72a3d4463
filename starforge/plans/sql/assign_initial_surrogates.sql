-- First snapshot numbered 1..N by customer_id in code-point order, NULL last.
SELECT *, row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS id_dim_clientes
FROM @include(customer_first_snapshot) AS f
