-- The observations whose product and competitor exist, with the names that belong to them.
SELECT h.id, product_id, sku, p.name AS product_name, c.name AS category, shop.name AS competitor_name,
       price, currency, in_stock, scraped_at
FROM price_history h
JOIN products p ON p.id = h.product_id
JOIN competitors shop ON shop.id = h.competitor_id
LEFT JOIN categories c ON c.id = p.category_id
