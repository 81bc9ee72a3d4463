-- One row per record of a successful page, fields as text.
WITH r AS (
  SELECT run_id, page_no, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec
  FROM @include(api_successful_pages) AS p
  WHERE json_type(body, '$.data') = 'ARRAY')
SELECT run_id, page_no,
       rec->>'customer_id' AS customer_id, rec->>'company_name' AS company_name,
       rec->>'contact_name' AS contact_name, rec->>'contact_title' AS contact_title,
       rec->>'address' AS address, rec->>'city' AS city, rec->>'region' AS region,
       rec->>'postal_code' AS postal_code, rec->>'country' AS country, rec->>'phone' AS phone,
       rec->>'fax' AS fax
FROM r
