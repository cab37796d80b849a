SELECT 'category' AS facet, name AS value FROM categories WHERE id IN (SELECT category_id FROM products)
UNION
SELECT 'competitor', name FROM competitors WHERE id IN (SELECT competitor_id FROM price_history)
UNION
SELECT 'product', name FROM products
