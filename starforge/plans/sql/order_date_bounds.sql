-- First and last order date of the silver fact.
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date FROM @include(silver_order_fact) AS f
