-- Suppliers of products on wide order rows.
SELECT w.supplier_id, s.company_name, s.contact_name, s.contact_title, s.city, s.region,
       s.postal_code, s.country, s.phone, s.fax
FROM (SELECT DISTINCT supplier_id FROM @include(wide_orders) AS x) AS w
LEFT JOIN @include(current_suppliers) AS s ON s.supplier_id = w.supplier_id
