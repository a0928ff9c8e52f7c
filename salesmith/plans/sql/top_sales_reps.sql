SELECT s.sales_rep_id, any_value(s.first_name) AS first_name, any_value(s.last_name) AS last_name,
       CAST(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS total_revenue
FROM sales_team s
JOIN order_headers h ON s.sales_rep_id = h.sales_rep_id
JOIN order_details d ON h.order_id = d.order_id
WHERE h.order_status <> 'Cancelled' AND h.order_date >= DATE '2024-12-31' - INTERVAL 30 DAY
GROUP BY s.sales_rep_id
ORDER BY total_revenue DESC NULLS LAST, s.sales_rep_id
LIMIT 10
