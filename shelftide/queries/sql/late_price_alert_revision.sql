WITH earlier AS (
    @price_alert_detection
), later AS (
    WITH observations AS (
        FROM price_history
        UNION ALL BY NAME
        FROM (
            @price_insert_ignore
        )
    )
    FROM (
        @observation_alerts
    )
), revised AS (
    SELECT product_id, competitor_id, created_at, alert_type,
           CASE WHEN later.old_price IS NULL THEN 'withdrawn' WHEN earlier.old_price IS NULL THEN 'added'
                ELSE 'changed' END AS revision,
           new_price, earlier.old_price AS old_price_before, later.old_price AS old_price_after
    FROM earlier FULL JOIN later USING (product_id, competitor_id, created_at, alert_type, new_price)
    WHERE earlier.old_price IS DISTINCT FROM later.old_price
)
FROM revised
SEMI JOIN (SELECT *, scraped_at AS created_at FROM price_history) USING (product_id, competitor_id, created_at)
