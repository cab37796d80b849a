SELECT 'competitors' AS table_name, 'competitors' AS found_as,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM competitors
UNION ALL SELECT 'categories', 'categories', count(*), min(id), max(id) FROM categories
UNION ALL SELECT 'products', 'products', count(*), min(id), max(id) FROM products
UNION ALL SELECT 'price_history', 'price_history', count(*), min(id), max(id) FROM price_history
UNION ALL SELECT 'price_alerts', 'alerts', count(*), min(id), max(id) FROM price_alerts
UNION ALL SELECT 'scrape_runs', NULL, 0, NULL, NULL
