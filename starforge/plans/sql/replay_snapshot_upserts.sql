-- Every customers snapshot applied in order: key by (first snapshot, id),
-- tracked attributes from the latest snapshot holding the id, city from the first.
WITH rows AS (
  SELECT DISTINCT v.snapshot_no, c.customer_id, c.company_name, c.contact_name, c.phone, c.fax, c.city
  FROM oltp_customers c JOIN @include(customer_snapshot_versions) AS v USING (src_file, landed_at)),
h AS (
  SELECT customer_id, min(snapshot_no) AS first_no,
         arg_max(struct_pack(company_name, contact_name, phone, fax), snapshot_no) AS last,
         arg_min_null(city, snapshot_no) AS city
  FROM rows GROUP BY customer_id)
SELECT customer_id, last.company_name, last.contact_name, last.phone, last.fax, city,
       row_number() OVER (ORDER BY first_no, customer_id ASC NULLS LAST) AS id_dim_clientes
FROM h
