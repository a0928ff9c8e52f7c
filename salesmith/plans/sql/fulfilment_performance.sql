SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, count(shipped_date) AS shipped,
       avg(CASE WHEN shipped_date >= order_date THEN shipped_date - order_date END) AS avg_days_to_ship,
       count(CASE WHEN shipped_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date > required_date THEN 1 END) AS late,
       count(CASE WHEN shipped_date < order_date THEN 1 END) AS shipped_before_ordered
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
