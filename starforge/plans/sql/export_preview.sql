-- First five export rows sorted by every column, NULL first.
SELECT * FROM @include(flatten_star) AS x
ORDER BY ALL ASC NULLS FIRST
LIMIT 5
