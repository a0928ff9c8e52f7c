WITH f AS (
  SELECT h.order_date AS day, h.sales_rep_id, p.category, d.quantity * d.unit_price * (1 - d.discount * 0.01) AS rev
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id LEFT JOIN products p ON d.product_id = p.product_id
  WHERE h.order_status <> 'Cancelled'
), t AS (
  SELECT * FROM sales_targets WHERE start_date <= DATE '2024-11-15' AND DATE '2024-11-15' <= end_date
), a AS (
  SELECT t.*, CAST(COALESCE((SELECT SUM(rev) FROM f WHERE f.day BETWEEN t.start_date AND DATE '2024-11-15'
                    AND (t.sales_rep_id IS NULL OR f.sales_rep_id = t.sales_rep_id)
                    AND (t.product_category IS NULL OR f.category = t.product_category)), 0) AS DECIMAL(38,6)) AS actual_to_date,
         CAST(DATE '2024-11-15' - t.start_date + 1 AS INTEGER) AS elapsed_days,
         CAST(t.end_date - t.start_date + 1 AS INTEGER) AS period_days
  FROM t
)
SELECT target_id, actual_to_date, elapsed_days, period_days,
       CAST(revenue_target AS DOUBLE) * elapsed_days / period_days AS expected_to_date,
       CASE WHEN CAST(revenue_target AS DOUBLE) * elapsed_days / period_days = 0 THEN NULL
            ELSE 100.0 * CAST(actual_to_date AS DOUBLE) / (CAST(revenue_target AS DOUBLE) * elapsed_days / period_days) END AS pace_pct
FROM a
