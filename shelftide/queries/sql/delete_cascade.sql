WITH gone_products AS (
    SELECT id FROM products WHERE id IN (SELECT product_id FROM admin_requests WHERE request_type = 'delete_product')
), gone_competitors AS (
    SELECT id FROM competitors
    WHERE id IN (SELECT competitor_id FROM admin_requests WHERE request_type = 'delete_competitor')
)
SELECT 'products' AS table_name, id, 'product' AS cause FROM gone_products
UNION ALL
SELECT 'competitors', id, 'competitor' FROM gone_competitors
UNION ALL
SELECT 'price_alerts', id, 'product' FROM price_alerts WHERE product_id IN (FROM gone_products)
UNION ALL
SELECT 'price_history', id, if(product_id IN (FROM gone_products), 'product', 'competitor')
FROM price_history
WHERE product_id IN (FROM gone_products) OR competitor_id IN (FROM gone_competitors)
