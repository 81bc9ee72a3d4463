-- Export rows per employee surrogate key.
SELECT id_dim_funcionarios, count(*) AS rows FROM @include(flatten_star) AS x GROUP BY 1
