-- Keyed fact stamped with the run's load time.
SELECT *, TIMESTAMP '2025-12-01 00:00:00' AS dtCarga FROM @include(resolve_fact_keys) AS r
