WITH f AS (
  SELECT strftime(h.order_date, '%Y-%m') AS month, h.sales_rep_id,
         CAST(COALESCE(SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)), 0) AS DECIMAL(38,6)) AS revenue
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status <> 'Cancelled' AND h.sales_rep_id IS NOT NULL AND h.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, sales_rep_id, revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank_in_month,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share_of_month
FROM f
