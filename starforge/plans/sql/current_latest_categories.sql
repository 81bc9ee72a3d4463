-- Latest landed row of every category.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY landed_at DESC) AS rn FROM oltp_categories)
WHERE rn = 1
