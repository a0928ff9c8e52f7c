SELECT * FROM order_details WHERE order_id = (SELECT min(order_id) FROM order_headers)
