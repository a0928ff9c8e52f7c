WITH cu AS (SELECT customer_id, CAST(date_trunc('month', created_date) AS DATE) AS cs FROM customers WHERE created_date IS NOT NULL),
a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS om FROM order_headers
  WHERE order_status <> 'Cancelled' AND order_date IS NOT NULL AND customer_id IS NOT NULL
),
j AS (SELECT cu.cs, date_diff('month', cu.cs, a.om) AS ms FROM a JOIN cu ON a.customer_id = cu.customer_id),
sz AS (SELECT cs, count(*) AS cohort_size FROM cu GROUP BY cs)
SELECT strftime(j.cs, '%Y-%m') AS cohort_month, CAST(j.ms AS INTEGER) AS months_since, sz.cohort_size,
       count(*) AS active_customers, count(*) / sz.cohort_size AS retention_rate
FROM j JOIN sz ON j.cs = sz.cs WHERE j.ms >= 0 GROUP BY j.cs, j.ms, sz.cohort_size
