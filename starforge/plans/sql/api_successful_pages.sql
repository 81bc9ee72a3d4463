-- HTTP 200 responses whose body is a JSON object, latest fetch per (run, page).
SELECT * FROM (
  SELECT *, max(fetched_at) OVER (PARTITION BY run_id, page_no) AS latest
  FROM api_customer_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
WHERE fetched_at = latest
