SELECT * FROM customers WHERE country = 'Canada' AND province IN ('NL', 'Newfoundland and Labrador')
