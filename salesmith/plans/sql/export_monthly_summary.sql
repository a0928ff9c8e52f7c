SELECT year_month, count(*) AS row_count FROM (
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
) GROUP BY year_month
