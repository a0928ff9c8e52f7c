WITH RECURSIVE links AS (
  SELECT s.sales_rep_id AS cur, s.manager_id AS nxt FROM sales_team s
  WHERE s.manager_id IN (SELECT sales_rep_id FROM sales_team)
), walk(member, leader, path) AS (
  SELECT sales_rep_id, sales_rep_id, [sales_rep_id] FROM sales_team
  UNION ALL
  SELECT w.member, l.nxt, list_append(w.path, l.nxt)
  FROM walk w JOIN links l ON w.leader = l.cur
  WHERE NOT list_contains(w.path, l.nxt)
), pairs AS (
  SELECT DISTINCT member, leader FROM walk
), rev AS (
  SELECT h.sales_rep_id, SUM(d.quantity * d.unit_price * (1 - d.discount * 0.01)) AS r
  FROM order_headers h JOIN order_details d ON h.order_id = d.order_id
  WHERE h.order_status <> 'Cancelled'
  GROUP BY h.sales_rep_id
)
SELECT p.leader AS sales_rep_id, COUNT(*) AS team_size, CAST(COALESCE(SUM(rev.r), 0) AS DECIMAL(38,6)) AS team_revenue
FROM pairs p LEFT JOIN rev ON p.member = rev.sales_rep_id
GROUP BY p.leader
