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
