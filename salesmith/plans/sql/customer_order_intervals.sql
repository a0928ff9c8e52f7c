WITH d AS (
  SELECT DISTINCT customer_id, order_date FROM order_headers
  WHERE order_status <> 'Cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT customer_id, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d
)
SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
       max(order_date) AS last_order_date
FROM g GROUP BY customer_id HAVING count(*) >= 2
