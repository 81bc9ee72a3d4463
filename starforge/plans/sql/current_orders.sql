-- Current order headers: per order_id the row with the greatest landed_at;
-- ties go to the greatest row compared column by column, NULL lowest.
SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_via,
       freight, ship_name, ship_address, ship_city, ship_region, ship_postal_code, ship_country,
       landed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC, customer_id DESC NULLS LAST, employee_id DESC NULLS LAST,
               order_date DESC NULLS LAST, required_date DESC NULLS LAST, shipped_date DESC NULLS LAST,
               ship_via DESC NULLS LAST, freight DESC NULLS LAST, ship_name DESC NULLS LAST,
               ship_address DESC NULLS LAST, ship_city DESC NULLS LAST, ship_region DESC NULLS LAST,
               ship_postal_code DESC NULLS LAST, ship_country DESC NULLS LAST) AS rn
  FROM oltp_orders)
WHERE rn = 1
