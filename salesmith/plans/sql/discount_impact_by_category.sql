SELECT p.category, count(*) AS lines, count(CASE WHEN d.discount > 0 THEN 1 END) AS discounted_lines,
       CAST(SUM(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS gross,
       CAST(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS net,
       CAST(SUM(d.quantity * d.unit_price) - SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS DECIMAL(38,6)) AS given_away
FROM order_headers h JOIN order_details d ON h.order_id = d.order_id JOIN products p ON d.product_id = p.product_id
WHERE h.order_status <> 'Cancelled' AND d.discount IS NOT NULL
GROUP BY p.category
