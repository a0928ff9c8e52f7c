WITH o AS (
  SELECT h.order_id, h.payment_method, h.payment_status, SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS rev
  FROM order_headers h LEFT JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status <> 'Cancelled' GROUP BY 1, 2, 3
), g AS (
  SELECT payment_method, payment_status, count(*) AS orders, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,6)) AS revenue
  FROM o GROUP BY 1, 2
)
SELECT payment_method, payment_status, orders, revenue,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share_of_revenue
FROM g
