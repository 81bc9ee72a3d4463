-- One customer per id over both feeds, the database's row first, numbered by id.
SELECT customer_id, company_name, contact_name, phone, fax, city, feed,
       row_number() OVER (ORDER BY customer_id NULLS LAST) AS id_dim_clientes
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed DESC) AS choice
      FROM @include(stacked_customer_feeds) AS s)
WHERE choice = 1
