SELECT * FROM (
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
) WHERE sales_rep_id = 3
