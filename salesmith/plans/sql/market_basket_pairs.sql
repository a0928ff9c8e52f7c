WITH b AS (
  SELECT DISTINCT d.order_id, d.product_id FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_status <> 'Cancelled' AND d.product_id IS NOT NULL
), s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT product_a, product_b, support, support / sa.n AS confidence_a_to_b, support / sb.n AS confidence_b_to_a
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b
