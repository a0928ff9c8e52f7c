SELECT p.product_id, p.product_name, p.category, p.subcategory,
       CASE WHEN p.product_name IN (SELECT match_text FROM change_requests WHERE entity = 'product' AND action = 'reprice' AND match_text IS NOT NULL)
            THEN CAST(round(p.unit_price * 1.05, 2) AS DECIMAL(10,2)) ELSE p.unit_price END AS unit_price,
       p.cost_price, p.description, p.is_active
FROM products p
