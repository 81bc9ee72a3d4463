-- Key map of a daily replay: each landing day loads the orders touched that day, as of
-- that day; a member's key is its rank by (first day it appears, natural key).
WITH o AS (SELECT *, CAST(landed_at AS DATE) AS d FROM oltp_orders),
l AS (SELECT *, CAST(landed_at AS DATE) AS d FROM oltp_order_details),
ev AS (SELECT DISTINCT order_id, d AS run_day FROM o UNION SELECT DISTINCT order_id, d FROM l),
h AS (
  SELECT * FROM (
    SELECT ev.run_day, o.*, row_number() OVER (
        PARTITION BY o.order_id, ev.run_day
        ORDER BY o.landed_at DESC, o.customer_id DESC NULLS LAST, o.employee_id DESC NULLS LAST,
                 o.order_date DESC NULLS LAST, o.required_date DESC NULLS LAST, o.shipped_date DESC NULLS LAST,
                 o.ship_via DESC NULLS LAST, o.freight DESC NULLS LAST, o.ship_name DESC NULLS LAST,
                 o.ship_address DESC NULLS LAST, o.ship_city DESC NULLS LAST, o.ship_region DESC NULLS LAST,
                 o.ship_postal_code DESC NULLS LAST, o.ship_country DESC NULLS LAST) AS rn
    FROM ev JOIN o ON o.order_id = ev.order_id AND o.d <= ev.run_day)
  WHERE rn = 1),
lv AS (
  SELECT ev.order_id, ev.run_day, max(l.landed_at) AS v
  FROM ev JOIN l ON l.order_id = ev.order_id AND l.d <= ev.run_day GROUP BY ALL),
lr AS (SELECT lv.order_id, lv.run_day, l.product_id FROM lv JOIN l ON l.order_id = lv.order_id AND l.landed_at = lv.v),
sh AS (SELECT DISTINCT shipper_id FROM oltp_shippers),
pr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) rn FROM oltp_products) WHERE rn = 1),
w AS (
  SELECT h.run_day, h.customer_id, h.employee_id, sh.shipper_id, lr.product_id, pr.supplier_id, pr.category_id
  FROM h LEFT JOIN lr ON lr.order_id = h.order_id AND lr.run_day = h.run_day
  LEFT JOIN sh ON sh.shipper_id = h.ship_via
  LEFT JOIN pr ON pr.product_id = lr.product_id)
SELECT 'dim_clientes' AS dimension, CAST(k AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY first_day, k ASC NULLS LAST) AS surrogate_key
FROM (SELECT customer_id AS k, min(run_day) AS first_day FROM w GROUP BY customer_id)
UNION ALL
SELECT 'dim_entregadores' AS dimension, CAST(k AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY first_day, k ASC NULLS LAST) AS surrogate_key
FROM (SELECT shipper_id AS k, min(run_day) AS first_day FROM w GROUP BY shipper_id)
UNION ALL
SELECT 'dim_funcionarios' AS dimension, CAST(k AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY first_day, k ASC NULLS LAST) AS surrogate_key
FROM (SELECT employee_id AS k, min(run_day) AS first_day FROM w GROUP BY employee_id)
UNION ALL
SELECT 'dim_fornecedores' AS dimension, CAST(k AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY first_day, k ASC NULLS LAST) AS surrogate_key
FROM (SELECT supplier_id AS k, min(run_day) AS first_day FROM w GROUP BY supplier_id)
UNION ALL
SELECT 'dim_produtos' AS dimension, CAST(k AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY first_day, k ASC NULLS LAST) AS surrogate_key
FROM (SELECT product_id AS k, min(run_day) AS first_day FROM w GROUP BY product_id)
UNION ALL
SELECT 'dim_categorias' AS dimension, CAST(k AS VARCHAR) AS natural_key,
       row_number() OVER (ORDER BY first_day, k ASC NULLS LAST) AS surrogate_key
FROM (SELECT category_id AS k, min(run_day) AS first_day FROM w GROUP BY category_id)
