-- Employees referenced by a wide order row, with first || ' ' || last as full name.
SELECT w.employee_id, e.first_name, e.last_name, e.city, e.region, e.postal_code, e.country,
       e.first_name || ' ' || e.last_name AS full_name
FROM (SELECT DISTINCT employee_id FROM @include(wide_orders) AS x) AS w
LEFT JOIN @include(current_latest_employees) AS e ON e.employee_id = w.employee_id
