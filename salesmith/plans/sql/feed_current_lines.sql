WITH m AS (SELECT DISTINCT * FROM order_feed),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY received_at DESC, feed_line_id DESC) AS rn,
         count(*) OVER (PARTITION BY order_ref, line_no) AS versions
  FROM m
)
SELECT order_ref, line_no, feed_line_id, received_at, versions, customer_id, sales_rep_id, order_date, order_status,
       payment_method, payment_status, product_id, quantity, unit_price, discount
FROM r WHERE rn = 1
