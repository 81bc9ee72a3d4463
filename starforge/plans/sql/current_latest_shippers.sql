-- Latest landed row of every shipper.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY shipper_id ORDER BY landed_at DESC) AS rn FROM oltp_shippers)
WHERE rn = 1
