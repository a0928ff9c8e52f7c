-- Day by day: uncovered days of each active rep, joined to stretches.
WITH days AS (
  SELECT r.sales_rep_id, d.day::DATE AS day
  FROM sales_team r, generate_series(DATE '2023-01-01', DATE '2025-03-31', INTERVAL 1 DAY) AS d(day)
  WHERE r.is_active
), free AS (
  SELECT sales_rep_id, day, day - (row_number() OVER (PARTITION BY sales_rep_id ORDER BY day))::INT AS stretch
  FROM days
  WHERE NOT EXISTS (
    SELECT 1 FROM sales_targets s
    WHERE s.sales_rep_id = days.sales_rep_id AND days.day BETWEEN s.start_date AND s.end_date
  )
)
SELECT sales_rep_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM free GROUP BY sales_rep_id, stretch
