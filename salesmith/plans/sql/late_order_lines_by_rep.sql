WITH m AS (SELECT DISTINCT * FROM order_feed),
c AS (
  SELECT received_at, NULLIF(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS day_text,
         NULLIF(regexp_replace(sales_rep_id, '^\s+|\s+$', '', 'g'), '') AS rep_text
  FROM m
), d AS (
  SELECT CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(day_text AS DATE) END AS od,
         CASE WHEN regexp_matches(rep_text, '^[0-9]+$') THEN TRY_CAST(rep_text AS BIGINT) END AS sales_rep_id, received_at
  FROM c
), days AS (
  SELECT sales_rep_id, strftime(od, '%Y-%m') AS month,
         CAST((epoch_us(received_at) - epoch_us(CAST(od AS TIMESTAMP))) // 86400000000 AS INTEGER) AS age
  FROM d WHERE od IS NOT NULL
)
SELECT sales_rep_id, month, COUNT(*) AS lines, COUNT(*) FILTER (age >= 8) AS late_lines,
       COUNT(*) FILTER (age >= 8) / COUNT(*) AS late_share, MAX(age) FILTER (age >= 8) AS max_days_late
FROM days GROUP BY 1, 2
