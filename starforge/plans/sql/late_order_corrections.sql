-- Orders with two or more distinct header contents across landings.
WITH v AS (
  SELECT order_id, count(DISTINCT (customer_id, employee_id, order_date, required_date, shipped_date,
                                    ship_via, freight, ship_name, ship_address, ship_city, ship_region,
                                    ship_postal_code, ship_country)) AS versions,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM oltp_orders GROUP BY order_id)
SELECT v.order_id, c.order_date, v.first_landed_at, v.last_landed_at, v.versions
FROM v JOIN @include(current_orders) AS c USING (order_id)
WHERE v.versions >= 2
