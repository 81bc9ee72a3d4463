-- Greatest stored customer key, 0 for an empty dimension.
SELECT coalesce(max(id_dim_clientes), 0) AS max_key FROM @include(stored_customers) AS s
