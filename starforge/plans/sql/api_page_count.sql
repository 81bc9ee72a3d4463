-- Per run: announced pages (page 1's latest successful response), pages fetched, failures.
WITH ok AS (SELECT * FROM @include(api_successful_pages) AS p),
total AS (
  SELECT run_id, TRY_CAST(json_extract_string(body, '$.admpages.total_pages') AS INT) AS total_pages
  FROM ok WHERE page_no = 1),
runs AS (
  SELECT run_id, count(*) FILTER (WHERE http_status <> 200) AS failed_fetches
  FROM api_customer_pages GROUP BY run_id),
fetched AS (
  SELECT ok.run_id, count(DISTINCT ok.page_no) AS fetched_pages
  FROM ok JOIN total USING (run_id)
  WHERE ok.page_no BETWEEN 1 AND total.total_pages GROUP BY ok.run_id)
SELECT runs.run_id, total.total_pages, coalesce(fetched.fetched_pages, 0) AS fetched_pages,
       runs.failed_fetches, coalesce(coalesce(fetched.fetched_pages, 0) = total.total_pages, false) AS complete
FROM runs LEFT JOIN total USING (run_id) LEFT JOIN fetched USING (run_id)
