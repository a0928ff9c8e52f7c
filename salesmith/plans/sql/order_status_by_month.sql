SELECT strftime(order_date, '%Y-%m') AS month, order_status, count(*) AS orders,
       count(*) / SUM(count(*)) OVER (PARTITION BY strftime(order_date, '%Y-%m')) AS share_of_month
FROM order_headers GROUP BY 1, 2
