-- Silver fact rows with a NULL key or a key missing from the current snapshot tables.
WITH f AS (SELECT * FROM @include(silver_order_fact) AS x),
j AS (
  SELECT f.order_id, f.order_date, f.customer_id, f.shipper_id, f.employee_id, f.supplier_id,
         f.product_id, f.category_id,
         list_filter([
           CASE WHEN f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM oltp_customers) THEN 'customer' END,
           CASE WHEN f.shipper_id IS NULL OR f.shipper_id NOT IN (SELECT shipper_id FROM oltp_shippers) THEN 'shipper' END,
           CASE WHEN f.employee_id IS NULL OR f.employee_id NOT IN (SELECT employee_id FROM oltp_employees) THEN 'employee' END,
           CASE WHEN f.supplier_id IS NULL OR f.supplier_id NOT IN (SELECT supplier_id FROM oltp_suppliers) THEN 'supplier' END,
           CASE WHEN f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM oltp_products) THEN 'product' END,
           CASE WHEN f.category_id IS NULL OR f.category_id NOT IN (SELECT category_id FROM oltp_categories) THEN 'category' END],
           lambda x: x IS NOT NULL) AS unmatched
  FROM f)
SELECT * FROM j WHERE len(unmatched) > 0
