SELECT 'competitor' AS dimension, name, id AS stored_id, base_url FROM competitors
UNION ALL
SELECT 'category', name, id, NULL FROM categories
UNION ALL
SELECT 'competitor', name, NULL, first(base_url ORDER BY request_id)
FROM admin_requests ANTI JOIN competitors USING (name)
WHERE request_type = 'add_competitor' AND name IS NOT NULL
GROUP BY name
UNION ALL
SELECT DISTINCT 'category', name, NULL, NULL
FROM admin_requests ANTI JOIN categories USING (name)
WHERE request_type = 'add_category' AND name IS NOT NULL
