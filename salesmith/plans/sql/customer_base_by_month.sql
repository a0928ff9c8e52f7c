-- Every customer's state at every month's start and end, from its latest change before then.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS m
  FROM customer_status_changes
), states AS (
  SELECT m, customer_id,
    coalesce(arg_max(new_status = 'Active', (changed_at, change_id)) FILTER (changed_at < m), false) AS before,
    coalesce(arg_max(new_status = 'Active', (changed_at, change_id)) FILTER (changed_at < m + INTERVAL 1 MONTH), false) AS after,
    count(*) FILTER (changed_at < m) > 0 AS known
  FROM months, customer_status_changes GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS month,
  count(*) FILTER (before) AS active_start,
  count(*) FILTER (after AND NOT before AND NOT known) AS joined,
  count(*) FILTER (after AND NOT before AND known) AS returned,
  count(*) FILTER (before AND NOT after) AS lost,
  count(*) FILTER (after) AS active_end,
  count(*) FILTER (before AND NOT after) / nullif(count(*) FILTER (before), 0) AS churn_rate
FROM states GROUP BY m
