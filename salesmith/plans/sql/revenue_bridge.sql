WITH y AS (
  SELECT p.category, d.product_id, year(h.order_date) AS yr, SUM(d.quantity) AS q,
         SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS r
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id JOIN products p ON d.product_id = p.product_id
  WHERE h.order_status <> 'Cancelled' AND h.order_date IS NOT NULL AND d.quantity * d.unit_price * d.discount IS NOT NULL
  GROUP BY 1, 2, 3
), later AS (SELECT DISTINCT yr FROM y WHERE yr > (SELECT MIN(yr) FROM y)),
past AS (SELECT category, product_id, yr + 1 AS yr, q, r FROM y),
pairs AS (
  SELECT COALESCE(n.yr, b.yr) AS yr, CASE WHEN n.yr IS NULL THEN b.category ELSE n.category END AS category,
         n.q AS qn, n.r AS rn, b.q AS qb, b.r AS rb
  FROM y n FULL JOIN past b ON n.product_id = b.product_id AND n.yr = b.yr
), effects AS (
  SELECT *, CASE WHEN rn IS NULL OR rb IS NULL THEN 0 WHEN qb = 0 THEN 0
                 ELSE (qn - qb) * CAST(rb AS DOUBLE) / CAST(qb AS DOUBLE) END AS by_units,
         CASE WHEN rn IS NOT NULL AND rb IS NOT NULL THEN CAST(rn - rb AS DOUBLE) ELSE 0 END AS matched
  FROM pairs
)
SELECT CAST(yr AS INTEGER) AS year, category,
       CAST(COALESCE(SUM(rb), 0) AS DECIMAL(38,6)) AS revenue_before,
       CAST(COALESCE(SUM(rn), 0) AS DECIMAL(38,6)) AS revenue_after,
       CAST(COALESCE(SUM(rn) FILTER (rb IS NULL), 0) AS DECIMAL(38,6)) AS new_products,
       CAST(COALESCE(-SUM(rb) FILTER (rn IS NULL), 0) AS DECIMAL(38,6)) AS dropped_products,
       ROUND(SUM(by_units), 2) AS quantity_effect, ROUND(SUM(matched - by_units), 2) AS price_effect
FROM effects WHERE yr IN (SELECT yr FROM later) GROUP BY 1, 2
