WITH f AS (
  SELECT h.order_id, c.country, c.province,
         SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS rev
  FROM order_headers h
  JOIN order_details d ON h.order_id = d.order_id
  LEFT JOIN customers c ON h.customer_id = c.customer_id
  WHERE h.order_status <> 'Cancelled'
  GROUP BY h.order_id, c.country, c.province
)
SELECT 'province' AS level, country, province, CAST(SUM(rev) AS DECIMAL(38,6)) AS total_sales, COUNT(*) AS order_count FROM f GROUP BY country, province
UNION ALL
SELECT 'country', country, NULL, CAST(SUM(rev) AS DECIMAL(38,6)), COUNT(*) FROM f GROUP BY country
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(rev) AS DECIMAL(38,6)), COUNT(*) FROM f
