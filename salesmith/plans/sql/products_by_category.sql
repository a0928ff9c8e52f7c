SELECT * FROM products WHERE category = 'Electronics'
