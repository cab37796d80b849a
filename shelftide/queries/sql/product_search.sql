SELECT p.id, sku, p.name, c.name AS category
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE regexp_matches(p.name, 'steel (headphones|kettle)|^sév|[0-9]-pack', 'i')
