SELECT * FROM order_details
WHERE product_id = (SELECT min(product_id) FROM products WHERE product_name = 'Vantor Notebook 14')
