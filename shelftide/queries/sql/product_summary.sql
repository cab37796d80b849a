SELECT p.id AS product_id, competitor_id, sku, p.name AS product_name, c.name AS category_name,
       price AS current_best_price, in_stock, scraped_at AS last_updated
FROM products p
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN (
    @latest_prices
) newest ON newest.product_id = p.id
