-- As scd1_update, but only two non-NULL unequal values count as a change.
WITH j AS (
  SELECT s.*,
         b.company_name AS n_company_name, b.contact_name AS n_contact_name, b.phone AS n_phone, b.fax AS n_fax,
         (coalesce(s.company_name <> b.company_name, false) OR coalesce(s.contact_name <> b.contact_name, false)
          OR coalesce(s.phone <> b.phone, false) OR coalesce(s.fax <> b.fax, false)) AS diff
  FROM @include(stored_customers) AS s
  LEFT JOIN @include(customer_latest_snapshot) AS b ON s.customer_id IS NOT DISTINCT FROM b.customer_id)
SELECT customer_id,
       CASE WHEN diff THEN n_company_name ELSE company_name END AS company_name,
       CASE WHEN diff THEN n_contact_name ELSE contact_name END AS contact_name,
       CASE WHEN diff THEN n_phone ELSE phone END AS phone,
       CASE WHEN diff THEN n_fax ELSE fax END AS fax,
       city, id_dim_clientes
FROM j
