WITH f AS (
  SELECT h.order_date AS day, h.sales_rep_id, p.category,
         d.quantity * d.unit_price * (1 - d.discount * 0.01) AS rev
  FROM order_headers h
  JOIN order_details d ON h.order_id = d.order_id
  LEFT JOIN products p ON d.product_id = p.product_id
  WHERE h.order_status <> 'Cancelled'
), a AS (
  SELECT t.*,
         CAST(COALESCE((SELECT SUM(rev) FROM f
                        WHERE f.day BETWEEN t.start_date AND t.end_date
                          AND f.sales_rep_id = t.sales_rep_id
                          AND (t.product_category IS NULL OR f.category = t.product_category)), 0) AS DECIMAL(38,6)) AS actual_revenue
  FROM sales_targets t
  WHERE t.sales_rep_id IN (SELECT sales_rep_id FROM sales_team)
)
SELECT a.target_id, a.sales_rep_id, a.revenue_target, a.actual_revenue, s.commission_rate,
       CAST(a.actual_revenue * s.commission_rate AS DECIMAL(38,9)) AS commission,
       CAST(greatest(a.actual_revenue - a.revenue_target, 0) * 0.10 AS DECIMAL(38,8)) AS bonus
FROM a JOIN sales_team s ON a.sales_rep_id = s.sales_rep_id
