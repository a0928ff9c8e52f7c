WITH m AS (SELECT DISTINCT * FROM order_feed),
c AS (
  SELECT feed_line_id, received_at, order_ref, line_no,
         NULLIF(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), '') AS status,
         NULLIF(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS od,
         NULLIF(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS pr,
         NULLIF(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS qt,
         NULLIF(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS up,
         NULLIF(regexp_replace(discount, '^\s+|\s+$', '', 'g'), '') AS di
  FROM m
), t AS (
  SELECT *,
         CASE WHEN regexp_matches(od, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(od AS DATE) END AS order_date,
         CASE WHEN regexp_matches(pr, '^[0-9]+$') THEN TRY_CAST(pr AS BIGINT) END AS product_id,
         CASE WHEN regexp_matches(qt, '^-?[0-9]+$') THEN TRY_CAST(qt AS INTEGER) END AS quantity,
         CASE WHEN regexp_matches(up, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(up AS DECIMAL(10,2)) END AS unit_price,
         CASE WHEN regexp_matches(di, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(di AS DECIMAL(5,2)) END AS disc
  FROM c
), v AS (
  SELECT *, COALESCE(disc, 0) AS discount FROM t
  WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND NOT (di IS NOT NULL AND disc IS NULL)
    AND received_at < CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_ref, line_no ORDER BY received_at DESC, feed_line_id DESC) AS rn FROM v
)
SELECT order_date, count(DISTINCT order_ref) AS orders, count(*) AS lines,
       CAST(COALESCE(SUM(quantity * unit_price * (1 - discount * 0.01)), 0) AS DECIMAL(38,6)) AS revenue
FROM r WHERE rn = 1 AND (status IS NULL OR status <> 'Cancelled')
GROUP BY order_date
