-- Latest landed row of every employee.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY landed_at DESC) AS rn FROM oltp_employees)
WHERE rn = 1
