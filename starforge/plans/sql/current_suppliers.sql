-- Latest landed row of every supplier.
SELECT supplier_id, company_name, contact_name, contact_title, address, city, region,
       postal_code, country, phone, fax, homepage, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY landed_at DESC) AS rn
      FROM oltp_suppliers)
WHERE rn = 1
