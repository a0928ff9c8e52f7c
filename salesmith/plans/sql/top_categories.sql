SELECT p.category,
       CAST(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS total_revenue,
       CAST(SUM(d.quantity * (d.unit_price * (1 - d.discount * 0.01) - p.cost_price)) AS DECIMAL(38,6)) AS total_profit,
       CAST(SUM(d.quantity) AS BIGINT) AS total_units
FROM order_headers h
JOIN order_details d ON h.order_id = d.order_id
JOIN products p ON d.product_id = p.product_id
WHERE h.order_status <> 'Cancelled'
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category
LIMIT 10
