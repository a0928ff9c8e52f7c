WITH f AS (
  SELECT d.product_id, h.customer_id, d.quantity * d.unit_price * (1 - d.discount * 0.01) AS rev
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status <> 'Cancelled' AND h.order_date >= DATE '2024-12-31' - INTERVAL 90 DAY AND h.order_date <= DATE '2024-12-31'
)
SELECT 'product' AS kind, product_id AS entity_id, count(*) AS lines, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,6)) AS revenue
FROM f WHERE product_id IN (SELECT product_id FROM products WHERE is_active = false) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*), CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,6))
FROM f WHERE customer_id IN (SELECT customer_id FROM customers WHERE status = 'Inactive') GROUP BY customer_id
