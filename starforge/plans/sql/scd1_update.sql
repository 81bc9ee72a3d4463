-- Stored customers; tracked columns take the batch values when any differs null-safely.
WITH j AS (
  SELECT s.*, b.probe IS NOT NULL AS matched,
         b.company_name AS n_company_name, b.contact_name AS n_contact_name, b.phone AS n_phone, b.fax AS n_fax,
         (s.company_name IS DISTINCT FROM b.company_name OR s.contact_name IS DISTINCT FROM b.contact_name
          OR s.phone IS DISTINCT FROM b.phone OR s.fax IS DISTINCT FROM b.fax) AS diff
  FROM @include(stored_customers) AS s
  LEFT JOIN (SELECT *, 1 AS probe FROM @include(customer_latest_snapshot) AS l) AS b
    ON s.customer_id IS NOT DISTINCT FROM b.customer_id)
SELECT customer_id,
       CASE WHEN matched AND diff THEN n_company_name ELSE company_name END AS company_name,
       CASE WHEN matched AND diff THEN n_contact_name ELSE contact_name END AS contact_name,
       CASE WHEN matched AND diff THEN n_phone ELSE phone END AS phone,
       CASE WHEN matched AND diff THEN n_fax ELSE fax END AS fax,
       city, id_dim_clientes
FROM j
