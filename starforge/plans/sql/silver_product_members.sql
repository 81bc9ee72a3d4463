-- Products on wide order rows; list_price is the product's unit price.
SELECT w.product_id, p.product_name, p.discontinued, p.unit_price AS list_price
FROM (SELECT DISTINCT product_id FROM @include(wide_orders) AS x) AS w
LEFT JOIN @include(current_products) AS p ON p.product_id = w.product_id
