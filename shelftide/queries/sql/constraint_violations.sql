WITH named AS (
    SELECT 'competitors' AS table_name, name FROM competitors
    UNION ALL SELECT 'categories', name FROM categories
), listed AS (
    SELECT 'products' AS table_name, * FROM products
    UNION ALL BY NAME SELECT 'product_updates' AS table_name, * FROM product_updates
), observed AS (
    SELECT 'price_history' AS table_name, * FROM price_history
    UNION ALL BY NAME SELECT 'price_updates' AS table_name, * FROM price_updates
), counted AS (
    SELECT table_name, MAP {
        'not_null:name': count(*) - count(name),
        'unique': count(name) - count(DISTINCT name)
    } AS rules
    FROM named GROUP BY table_name
    UNION ALL
    SELECT table_name, MAP {
        'not_null:sku': count(*) - count(sku),
        'not_null:name': count(*) - count(name),
        'unique': count(sku) - count(DISTINCT sku),
        'foreign_key:category_id': count(*) FILTER (category_id NOT IN (SELECT id FROM categories)),
        'foreign_key:source_competitor_id': count(*) FILTER (source_competitor_id NOT IN (SELECT id FROM competitors))
    }
    FROM listed GROUP BY table_name
    UNION ALL
    SELECT table_name, MAP {
        'not_null:product_id': count(*) - count(product_id),
        'not_null:competitor_id': count(*) - count(competitor_id),
        'not_null:price': count(*) - count(price),
        'unique': count(whole_key) - count(DISTINCT whole_key),
        'foreign_key:product_id': count(*) FILTER (product_id NOT IN (SELECT id FROM products)),
        'foreign_key:competitor_id': count(*) FILTER (competitor_id NOT IN (SELECT id FROM competitors))
    }
    FROM (SELECT *, product_id || ' ' || competitor_id || ' ' || scraped_at AS whole_key FROM observed)
    GROUP BY table_name
    UNION ALL
    SELECT 'price_alerts', MAP {
        'not_null:product_id': count(*) - count(product_id),
        'not_null:alert_type': count(*) - count(alert_type),
        'enum:alert_type':
            count(*) FILTER (alert_type NOT IN ('price_drop', 'price_increase', 'back_in_stock', 'out_of_stock')),
        'foreign_key:product_id': count(*) FILTER (product_id NOT IN (SELECT id FROM products))
    }
    FROM price_alerts
    UNION ALL
    SELECT 'scrape_runs', MAP {
        'not_null:status': count(*) - count(status),
        'enum:status': count(*) FILTER (status NOT IN ('running', 'completed', 'failed')),
        'foreign_key:competitor_id': count(*) FILTER (competitor_id NOT IN (SELECT id FROM competitors))
    }
    FROM scrape_runs
)
SELECT table_name, unnest(map_keys(rules)) AS rule, unnest(map_values(rules)) AS violations FROM counted
