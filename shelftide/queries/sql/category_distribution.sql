SELECT c.name AS category, count(*) AS product_count, count(*) / sum(count(*)) OVER () AS product_share,
       row_number() OVER (ORDER BY count(*) DESC, c.name)::INT AS position
FROM products p JOIN categories c ON c.id = p.category_id
GROUP BY c.name
