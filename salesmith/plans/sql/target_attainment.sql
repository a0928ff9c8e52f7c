WITH f AS (
  SELECT h.order_date AS day, h.sales_rep_id, p.category,
         d.quantity * d.unit_price * (1 - d.discount * 0.01) AS rev
  FROM order_headers h
  JOIN order_details d ON h.order_id = d.order_id
  LEFT JOIN products p ON d.product_id = p.product_id
  WHERE h.order_status <> 'Cancelled'
), a AS (
  SELECT t.*,
         CAST(COALESCE((SELECT SUM(rev) FROM f
                        WHERE f.day BETWEEN t.start_date AND t.end_date
                          AND (t.sales_rep_id IS NULL OR f.sales_rep_id = t.sales_rep_id)
                          AND (t.product_category IS NULL OR f.category = t.product_category)), 0) AS DECIMAL(38,6)) AS actual_revenue
  FROM sales_targets t
), m AS (
  SELECT *, CAST(actual_revenue * 1000000 AS HUGEINT) AS micro, CAST(revenue_target * 100 AS HUGEINT) AS cents FROM a
)
SELECT target_id, sales_rep_id, target_period, start_date, end_date, product_category, revenue_target, actual_revenue,
       CAST(CASE WHEN cents = 0 THEN NULL
            ELSE CAST(sign(micro) * sign(cents) * ((2 * abs(micro) + abs(cents)) // (2 * abs(cents))) AS DECIMAL(36,0)) * 0.01 END AS DECIMAL(38,2)) AS attainment_pct
FROM m
