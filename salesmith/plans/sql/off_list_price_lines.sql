WITH j AS (
  SELECT d.order_detail_id, d.order_id, d.product_id, d.unit_price AS line_price, p.unit_price AS list_price,
         CAST((d.unit_price - p.unit_price) * 100 AS HUGEINT) AS dc, CAST(p.unit_price * 100 AS HUGEINT) AS lc
  FROM order_details d JOIN products p ON d.product_id = p.product_id
  WHERE abs(d.unit_price - p.unit_price) > p.unit_price * 0.10
)
SELECT order_detail_id, order_id, product_id, line_price, list_price,
       CAST(CASE WHEN lc = 0 THEN NULL
            ELSE CAST(sign(dc) * sign(lc) * ((2 * 10000 * abs(dc) + abs(lc)) // (2 * abs(lc))) AS DECIMAL(36,0)) * 0.01 END AS DECIMAL(38,2)) AS deviation_pct
FROM j
