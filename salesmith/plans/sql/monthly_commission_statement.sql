WITH f AS (
  SELECT h.sales_rep_id, strftime(h.order_date, '%Y-%m') AS month,
         CAST(COALESCE(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)), 0) AS DECIMAL(38,6)) AS revenue
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status <> 'Cancelled' AND h.sales_rep_id IS NOT NULL AND h.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT f.sales_rep_id, f.month, f.revenue, s.commission_rate,
       CAST(f.revenue * s.commission_rate AS DECIMAL(38,9)) AS commission
FROM f JOIN sales_team s ON f.sales_rep_id = s.sales_rep_id
