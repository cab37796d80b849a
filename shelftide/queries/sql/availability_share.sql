SELECT competitor_id, category_id, coalesce(sum(seconds), 0) / 3600 AS observed_hours,
       coalesce(sum(seconds) FILTER (NOT in_stock), 0) / 3600 AS out_hours,
       out_hours / nullif(observed_hours, 0) AS out_share,
       count(*) FILTER (in_stock AND NOT next_in_stock) AS stock_outs
FROM (
    SELECT competitor_id, category_id, in_stock, lead(in_stock) OVER series AS next_in_stock,
           epoch(lead(scraped_at) OVER series - scraped_at) AS seconds
    FROM price_history h JOIN products p ON p.id = h.product_id
    WHERE scraped_at IS NOT NULL AND in_stock IS NOT NULL
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at)
)
GROUP BY competitor_id, category_id
