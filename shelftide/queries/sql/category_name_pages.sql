SELECT category_name, page, list(name ORDER BY name) AS names
FROM (
    SELECT c.name AS category_name, p.name,
           (row_number() OVER (PARTITION BY c.name ORDER BY p.name) - 1) // 1000 + 1 AS page
    FROM products p JOIN categories c ON c.id = p.category_id
)
GROUP BY ALL
