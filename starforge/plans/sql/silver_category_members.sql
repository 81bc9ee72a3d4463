-- Categories of products on wide order rows.
SELECT w.category_id, c.category_name
FROM (SELECT DISTINCT category_id FROM @include(wide_orders) AS x) AS w
LEFT JOIN @include(current_latest_categories) AS c ON c.category_id = w.category_id
