-- Distinct order dates of the batch after the cutoff.
SELECT DISTINCT order_date FROM @include(cutoff_batch_fact) AS b
