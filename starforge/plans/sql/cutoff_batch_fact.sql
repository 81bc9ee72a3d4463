-- Full-data silver fact rows of orders whose current header landed on or after the cutoff.
SELECT f.* FROM @include(silver_order_fact) AS f
WHERE f.order_id IN (SELECT order_id FROM @include(current_orders) AS c
                     WHERE c.landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00')
