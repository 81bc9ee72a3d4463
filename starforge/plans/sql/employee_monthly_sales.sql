-- Sales per month and employee; an order's freight counts once, not once per line.
WITH per_order AS (
  SELECT order_id, date_trunc('month', order_date)::DATE AS first_day_of_month, employee_id,
         sum(quantity) AS units,
         sum(unit_price::DOUBLE * quantity * (1 - coalesce(discount::DOUBLE, 0))) AS net_sales,
         max(freight) AS freight
  FROM @include(silver_order_fact) AS f GROUP BY ALL)
SELECT first_day_of_month, p.employee_id, any_value(e.full_name) AS full_name, count(*) AS orders,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(net_sales), 0) AS net_sales,
       coalesce(sum(freight), 0)::DECIMAL(28, 2) AS freight
FROM per_order p LEFT JOIN @include(silver_employee_members) AS e ON e.employee_id = p.employee_id
GROUP BY first_day_of_month, p.employee_id
