WITH observations AS (
    SELECT id, product_id, competitor_id, scraped_at, price, in_stock FROM price_history
    UNION ALL
    SELECT NULL, product_id, competitor_id, scraped_at, price, in_stock FROM (
        @price_insert_ignore
    )
), series AS (
    SELECT product_id, competitor_id, count(*) OVER (PARTITION BY product_id, competitor_id) AS observations,
           price AS last_price, in_stock AS last_in_stock, scraped_at AS last_scraped_at
    FROM observations WHERE scraped_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at DESC, id DESC) = 1
), alerts AS (
    SELECT product_id, count(*) AS alert_rows, first(id ORDER BY created_at DESC NULLS LAST, id DESC) AS last_alert_id
    FROM price_alerts GROUP BY ALL
), requests AS (
    SELECT 'one' AS lookup, 'QUI-1006' AS request
    UNION SELECT 'skus', sku FROM product_updates
    UNION SELECT 'ids', product_id::VARCHAR FROM admin_requests
), answers AS (
    SELECT unnest(['one', 'skus', 'ids']) AS lookup, unnest([sku, sku, id::VARCHAR]) AS request, id AS product_id, name
    FROM products
)
SELECT lookup, request, product_id, competitor_id, name,
       if(product_id IS NULL, NULL, coalesce(observations, 0)) AS observation_count,
       last_price, last_in_stock, last_scraped_at,
       if(product_id IS NULL, NULL, coalesce(alert_rows, 0)) AS alert_count, last_alert_id
FROM requests
LEFT JOIN answers USING (lookup, request)
LEFT JOIN series USING (product_id)
LEFT JOIN alerts USING (product_id)
WHERE request IS NOT NULL
