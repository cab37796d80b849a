WITH gone_categories AS (
    SELECT id FROM categories
    WHERE id IN (SELECT category_id FROM admin_requests WHERE request_type = 'delete_category')
), gone_competitors AS (
    SELECT id FROM competitors
    WHERE id IN (SELECT competitor_id FROM admin_requests WHERE request_type = 'delete_competitor')
)
SELECT 'products' AS table_name, id, 'category_id' AS column_name, category_id AS old_value
FROM products WHERE category_id IN (FROM gone_categories)
UNION ALL
SELECT 'products', id, 'source_competitor_id', source_competitor_id
FROM products WHERE source_competitor_id IN (FROM gone_competitors)
UNION ALL
SELECT 'scrape_runs', id, 'competitor_id', competitor_id
FROM scrape_runs WHERE competitor_id IN (FROM gone_competitors)
