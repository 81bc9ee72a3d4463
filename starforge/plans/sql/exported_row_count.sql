-- Rows of the flattened export.
SELECT count(*) AS rows FROM @include(flatten_star) AS x
