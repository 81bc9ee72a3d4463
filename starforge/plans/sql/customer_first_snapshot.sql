-- Distinct member rows of the first snapshot of every customers file.
SELECT DISTINCT c.customer_id, c.company_name, c.contact_name, c.phone, c.fax, c.city
FROM oltp_customers c JOIN @include(customer_snapshot_versions) AS v USING (src_file, landed_at)
WHERE v.snapshot_no = 1
