WITH d AS (
  SELECT h.order_date AS day, SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS rev
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status <> 'Cancelled' AND h.order_date IS NOT NULL GROUP BY 1
), s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
r AS (SELECT s.day, CAST(COALESCE(d.rev, 0) AS DECIMAL(38,6)) AS revenue FROM s LEFT JOIN d ON s.day = d.day),
w AS (
  SELECT day, revenue,
         CAST(SUM(revenue) OVER (PARTITION BY year(day) ORDER BY day ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS ytd_revenue,
         CAST(SUM(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) * 1000000 AS HUGEINT) AS micro
  FROM r
)
SELECT day, revenue, ytd_revenue,
       CAST(CAST(sign(micro) * ((2 * abs(micro) * 1000000 + 7) // 14) AS DECIMAL(25,0)) * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(38,12)) AS avg_7d
FROM w
