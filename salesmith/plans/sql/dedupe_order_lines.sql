SELECT DISTINCT * FROM order_details
