-- Customers referenced by a wide order row, attributes from their latest row.
SELECT w.customer_id, c.company_name, c.contact_name, c.phone, c.fax, c.city
FROM (SELECT DISTINCT customer_id FROM @include(wide_orders) AS x) AS w
LEFT JOIN @include(current_customers) AS c ON c.customer_id = w.customer_id
