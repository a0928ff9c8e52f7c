WITH h AS (
  SELECT order_id, customer_id, order_date FROM order_headers
  WHERE order_status <> 'Cancelled' AND order_date IS NOT NULL AND order_date <= DATE '2024-12-31' AND customer_id IS NOT NULL
), o AS (
  SELECT h.customer_id, h.order_id, h.order_date, SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS rev
  FROM h LEFT JOIN order_details d ON h.order_id = d.order_id GROUP BY h.customer_id, h.order_id, h.order_date
), c AS (
  SELECT customer_id, CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days, count(*) AS frequency,
         CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,6)) AS monetary
  FROM o WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id
), n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM c CROSS JOIN n
