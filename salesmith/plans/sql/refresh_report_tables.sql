SELECT 'monthly_sales_summary' AS report_name, count(*) AS row_count FROM (
SELECT strftime(h.order_date, '%Y-%m') AS year_month, p.category, c.country, c.province,
       CAST(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS total_sales,
       CAST(SUM(d.quantity * (d.unit_price * (1 - d.discount * 0.01) - p.cost_price)) AS DECIMAL(38,6)) AS total_profit,
       COUNT(DISTINCT h.order_id) AS order_count,
       COUNT(DISTINCT h.customer_id) AS customer_count
FROM order_headers h
JOIN order_details d ON h.order_id = d.order_id
JOIN products p ON d.product_id = p.product_id
JOIN customers c ON h.customer_id = c.customer_id
WHERE h.order_status <> 'Cancelled'
GROUP BY 1, 2, 3, 4
)
UNION ALL SELECT 'sales_team_performance', count(*) FROM (
WITH j AS (
  SELECT s.sales_rep_id, s.first_name, s.last_name, s.province, s.commission_rate,
         h.order_id, h.customer_id, h.order_status,
         d.quantity * d.unit_price * (1 - d.discount * 0.01) AS revenue,
         d.quantity * (d.unit_price * (1 - d.discount * 0.01) - p.cost_price) AS profit
  FROM sales_team s
  LEFT JOIN order_headers h ON s.sales_rep_id = h.sales_rep_id
  LEFT JOIN order_details d ON h.order_id = d.order_id
  LEFT JOIN products p ON d.product_id = p.product_id
  WHERE h.order_status IS NULL OR h.order_status <> 'Cancelled'
), a AS (
  SELECT sales_rep_id, any_value(first_name || ' ' || last_name) AS sales_rep_name,
         any_value(province) AS province,
         COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
         CAST(SUM(revenue) AS DECIMAL(38,6)) AS total_sales,
         CAST(SUM(profit) AS DECIMAL(38,6)) AS total_profit,
         CAST(SUM(revenue) * 1000000 AS HUGEINT) AS s_micro, COUNT(revenue) AS n,
         any_value(commission_rate) AS commission_rate
  FROM j GROUP BY sales_rep_id
)
SELECT sales_rep_id, sales_rep_name, province, total_orders, unique_customers, total_sales, total_profit,
       CAST(CASE WHEN n = 0 THEN NULL ELSE CAST(sign(s_micro) * ((2 * abs(s_micro) + n * 10000) // (2 * n * 10000)) AS DECIMAL(36,0)) * 0.01 END AS DECIMAL(38,2)) AS avg_order_value,
       commission_rate,
       CAST(total_sales * commission_rate AS DECIMAL(38,9)) AS estimated_commission
FROM a
)
UNION ALL SELECT 'customer_lifetime_value', count(*) FROM (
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
)
UNION ALL SELECT 'product_performance', count(*) FROM (
WITH j AS (
  SELECT p.product_id, p.product_name, p.category, p.subcategory, p.unit_price AS list_price, p.cost_price,
         d.quantity, h.order_id, h.customer_id,
         d.quantity * d.unit_price * (1 - d.discount * 0.01) AS revenue,
         d.quantity * (d.unit_price * (1 - d.discount * 0.01) - p.cost_price) AS profit
  FROM products p
  LEFT JOIN order_details d ON p.product_id = d.product_id
  LEFT JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_status IS NULL OR h.order_status <> 'Cancelled'
)
SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
       any_value(subcategory) AS subcategory, any_value(list_price) AS unit_price, any_value(cost_price) AS cost_price,
       CAST(any_value(list_price) - any_value(cost_price) AS DECIMAL(11,2)) AS unit_margin,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(revenue) AS DECIMAL(38,6)) AS total_revenue,
       CAST(SUM(profit) AS DECIMAL(38,6)) AS total_profit,
       COUNT(DISTINCT order_id) AS times_ordered, COUNT(DISTINCT customer_id) AS unique_customers
FROM j GROUP BY product_id
)
