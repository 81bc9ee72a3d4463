-- Latest landed row of every customer.
SELECT customer_id, company_name, contact_name, contact_title, address, city, region,
       postal_code, country, phone, fax, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) AS rn
      FROM oltp_customers)
WHERE rn = 1
