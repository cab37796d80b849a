WITH selections AS (
    SELECT 'all' AS selection, (SELECT count(*) FROM products) AS total_products, avg(price) AS mean
    FROM price_history
    WHERE product_id IN (SELECT id FROM products)
    UNION ALL
    SELECT 'chosen',
           (SELECT count(*) FROM products p JOIN categories c ON c.id = p.category_id
            WHERE c.name IN ('Audio Gear', 'Kitchen Tools', 'Café Supplies')),
           avg(price)
    FROM (
        @filtered_prices
    )
)
SELECT selection, total_products, coalesce(mean, 0) AS avg_price,
       (SELECT count(*) FROM price_alerts
        WHERE alert_type = 'price_drop' AND created_at::DATE = '2024-03-31') AS price_drops_today,
       (SELECT count(*) FROM price_alerts) AS active_alerts
FROM selections
