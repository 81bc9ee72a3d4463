-- Latest-snapshot customers whose id (NULL equal to NULL) is not stored.
SELECT b.* FROM @include(customer_latest_snapshot) AS b
WHERE NOT EXISTS (SELECT 1 FROM @include(stored_customers) AS s
                  WHERE s.customer_id IS NOT DISTINCT FROM b.customer_id)
