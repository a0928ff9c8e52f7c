SELECT strftime(created_date, '%Y-%m') AS signup_month, customer_type, COUNT(*) AS new_customers
FROM customers
GROUP BY 1, 2
ORDER BY 1 DESC NULLS LAST, 2 NULLS FIRST
