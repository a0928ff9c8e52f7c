WITH RECURSIVE links AS (
  SELECT s.sales_rep_id AS cur, s.manager_id AS nxt FROM sales_team s
  WHERE s.manager_id IN (SELECT sales_rep_id FROM sales_team)
), walk(rep, cur, chain, stop_cycle) AS (
  SELECT sales_rep_id, sales_rep_id, CAST([] AS BIGINT[]), false FROM sales_team
  UNION ALL
  SELECT w.rep, l.nxt, list_append(w.chain, l.nxt), false
  FROM walk w JOIN links l ON w.cur = l.cur
  WHERE l.nxt <> w.rep AND NOT list_contains(w.chain, l.nxt)
), last AS (
  SELECT rep, arg_max(chain, len(chain)) AS chain, arg_max(cur, len(chain)) AS cur FROM walk GROUP BY rep
)
SELECT rep AS sales_rep_id, chain, CAST(len(chain) AS INTEGER) AS depth, cur AS top_rep_id,
       EXISTS (SELECT 1 FROM links l WHERE l.cur = last.cur AND (l.nxt = last.rep OR list_contains(last.chain, l.nxt))) AS on_cycle
FROM last
