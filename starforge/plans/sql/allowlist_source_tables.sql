-- Landed database table names on the ten-name allow-list.
SELECT DISTINCT source_table AS table_name FROM landed_files
WHERE feed = 'database'
  AND source_table IN ('customers', 'employees', 'categories', 'products', 'suppliers', 'orders',
                       'shippers', 'region', 'territories', 'order_details')
