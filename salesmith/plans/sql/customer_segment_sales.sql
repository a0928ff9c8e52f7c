SELECT c.customer_type, CAST(date_trunc('quarter', h.order_date) AS DATE) AS period_start,
       CAST(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS total_sales,
       COUNT(DISTINCT h.order_id) AS order_count,
       COUNT(DISTINCT h.customer_id) AS customer_count
FROM order_headers h
JOIN order_details d ON h.order_id = d.order_id
LEFT JOIN customers c ON h.customer_id = c.customer_id
WHERE h.order_status <> 'Cancelled'
GROUP BY 1, 2
