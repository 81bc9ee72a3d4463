-- Customers whose API record differs from the database's latest row, fields in column order.
WITH j AS (
  SELECT d.customer_id,
    list_filter([
      CASE WHEN d.company_name IS DISTINCT FROM a.company_name THEN 'company_name' END,
      CASE WHEN d.contact_name IS DISTINCT FROM a.contact_name THEN 'contact_name' END,
      CASE WHEN d.contact_title IS DISTINCT FROM a.contact_title THEN 'contact_title' END,
      CASE WHEN d.address IS DISTINCT FROM a.address THEN 'address' END,
      CASE WHEN d.city IS DISTINCT FROM a.city THEN 'city' END,
      CASE WHEN d.region IS DISTINCT FROM a.region THEN 'region' END,
      CASE WHEN d.postal_code IS DISTINCT FROM a.postal_code THEN 'postal_code' END,
      CASE WHEN d.country IS DISTINCT FROM a.country THEN 'country' END,
      CASE WHEN d.phone IS DISTINCT FROM a.phone THEN 'phone' END,
      CASE WHEN d.fax IS DISTINCT FROM a.fax THEN 'fax' END], lambda x: x IS NOT NULL) AS differing
  FROM @include(current_customers) AS d JOIN @include(land_api_customers) AS a USING (customer_id))
SELECT customer_id, differing FROM j WHERE len(differing) > 0
