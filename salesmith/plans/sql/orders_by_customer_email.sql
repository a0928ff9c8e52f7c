SELECT * FROM order_headers
WHERE customer_id IN (SELECT customer_id FROM customers WHERE email = 'procurement@brenlow-supply.example.com')
