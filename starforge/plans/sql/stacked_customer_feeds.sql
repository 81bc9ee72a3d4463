-- Database and API customers stacked by column name, marked by feed.
SELECT customer_id, company_name, contact_name, contact_title, address, city, region,
       postal_code, country, phone, fax, 'database' AS feed
FROM @include(current_customers) AS c
UNION ALL
SELECT *, 'api' FROM @include(land_api_customers) AS a
