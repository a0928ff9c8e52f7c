WITH m AS (SELECT DISTINCT * FROM order_feed),
c AS (
  SELECT *, NULLIF(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS od_text FROM m
),
d AS (
  SELECT *, CASE WHEN regexp_matches(od_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(od_text AS DATE) END AS od FROM c
)
SELECT feed_line_id, order_ref, line_no, od AS order_date, received_at,
       CAST((epoch_us(received_at) - epoch_us(CAST(od AS TIMESTAMP))) // 86400000000 AS INTEGER) AS days_late
FROM d
WHERE od IS NOT NULL AND received_at >= CAST(od + INTERVAL 8 DAY AS TIMESTAMP)
