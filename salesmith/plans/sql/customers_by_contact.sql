SELECT * FROM customers WHERE position(lower('ZOË') IN lower(contact_name)) > 0
