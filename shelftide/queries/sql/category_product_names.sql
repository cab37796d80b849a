SELECT c.name AS category_name, count(*) AS product_count, list(p.name ORDER BY p.name) AS all_products_in_category
FROM products p JOIN categories c ON c.id = p.category_id
GROUP BY c.name
