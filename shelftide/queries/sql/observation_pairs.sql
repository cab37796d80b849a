-- Each dated observation with the one before it. printf rounds the double's exact value.
SELECT *,
       CAST(printf('%.2f', (price::DOUBLE - old_price::DOUBLE) / nullif(old_price, 0)::DOUBLE * 100)
            AS DECIMAL(18, 2)) AS pct_change
FROM (
    SELECT *, lag(price) OVER series AS old_price, lag(in_stock) OVER series AS was_in_stock
    FROM observations
    WHERE scraped_at IS NOT NULL
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at)
)
