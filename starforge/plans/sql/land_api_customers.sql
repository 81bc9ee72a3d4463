-- Latest record per exact customer id over the records of complete runs.
WITH r AS (
  SELECT p.*, s.fetched_at
  FROM @include(api_page_records) AS p
  JOIN @include(api_successful_pages) AS s USING (run_id, page_no)
  WHERE run_id IN (SELECT run_id FROM @include(api_page_count) AS c WHERE complete))
SELECT customer_id, company_name, contact_name, contact_title, address, city, region,
       postal_code, country, phone, fax
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC,
        company_name DESC NULLS LAST, contact_name DESC NULLS LAST, contact_title DESC NULLS LAST,
        address DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST,
        postal_code DESC NULLS LAST, country DESC NULLS LAST, phone DESC NULLS LAST,
        fax DESC NULLS LAST) AS rn FROM r)
WHERE rn = 1
