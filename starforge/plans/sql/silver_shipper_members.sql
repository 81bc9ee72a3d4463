-- Shippers matched by a wide order row.
SELECT w.shipper_id, s.company_name AS company_name_shipper, s.phone AS phone_shipper
FROM (SELECT DISTINCT shipper_id FROM @include(wide_orders) AS x) AS w
LEFT JOIN @include(current_latest_shippers) AS s ON s.shipper_id = w.shipper_id
