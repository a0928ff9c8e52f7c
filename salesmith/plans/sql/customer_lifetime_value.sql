WITH j AS (
  SELECT c.customer_id, c.company_name, c.contact_name, c.customer_type, c.country, c.province,
         h.order_id, h.order_date,
         d.quantity * d.unit_price * (1 - d.discount * 0.01) AS revenue
  FROM customers c
  LEFT JOIN order_headers h ON c.customer_id = h.customer_id
  LEFT JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status IS NULL OR h.order_status <> 'Cancelled'
), a AS (
  SELECT customer_id, any_value(company_name) AS company_name, any_value(contact_name) AS contact_name,
         any_value(customer_type) AS customer_type, any_value(country) AS country, any_value(province) AS province,
         COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(revenue) AS DECIMAL(38,6)) AS total_spent,
         CAST(SUM(revenue) * 1000000 AS HUGEINT) AS s_micro, COUNT(revenue) AS n,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM j GROUP BY customer_id
)
SELECT customer_id, company_name, contact_name, customer_type, country, province, total_orders, total_spent,
       CAST(CASE WHEN n = 0 THEN NULL ELSE CAST(sign(s_micro) * ((2 * abs(s_micro) + n * 10000) // (2 * n * 10000)) AS DECIMAL(36,0)) * 0.01 END AS DECIMAL(38,2)) AS avg_order_value,
       first_order_date, last_order_date,
       CASE WHEN total_orders >= 5 THEN 'VIP' WHEN total_orders >= 2 THEN 'Regular' ELSE 'New' END AS customer_tier
FROM a
