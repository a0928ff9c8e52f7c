SELECT p.product_id, p.product_name, p.category, p.subcategory, p.unit_price, p.cost_price, p.description,
       CASE WHEN p.product_name IN (SELECT match_text FROM change_requests WHERE entity = 'product' AND action = 'deactivate' AND match_text IS NOT NULL)
            THEN false ELSE p.is_active END AS is_active
FROM products p
