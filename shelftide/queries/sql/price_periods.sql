WITH marked AS (
    SELECT *, (price, currency, in_stock) IS DISTINCT FROM lag((price, currency, in_stock)) OVER series AS is_start
    FROM price_history
    WHERE scraped_at IS NOT NULL
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at) AS period
    FROM marked
)
SELECT product_id, competitor_id, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY product_id, competitor_id ORDER BY period) AS valid_to,
       price, currency, in_stock, count(*) AS observation_count
FROM numbered
GROUP BY product_id, competitor_id, period, price, currency, in_stock
