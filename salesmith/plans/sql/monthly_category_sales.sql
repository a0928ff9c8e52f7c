SELECT strftime(h.order_date, '%Y-%m') AS month, p.category,
       CAST(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS total_sales
FROM order_headers h
JOIN order_details d ON h.order_id = d.order_id
JOIN products p ON d.product_id = p.product_id
WHERE h.order_status <> 'Cancelled'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
