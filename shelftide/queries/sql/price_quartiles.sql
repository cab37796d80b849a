SELECT h.id AS observation_id, product_id, name, category_id, price,
       ntile(4) OVER (PARTITION BY category_id ORDER BY price, product_id, h.id)::INT AS price_quartile
FROM price_history h JOIN products p ON p.id = h.product_id
