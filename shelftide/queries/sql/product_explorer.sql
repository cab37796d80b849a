SELECT p.*, c.name AS category
FROM products p JOIN categories c ON c.id = p.category_id
WHERE c.name IN ('Audio Gear', 'Kitchen Tools', 'Café Supplies') AND regexp_matches(p.name, 'steel|bamboo|^sév', 'i')
