WITH observations AS (FROM price_history)
SELECT product_id, competitor_id, scraped_at, old_price, price,
       if(old_price <> 0, price - old_price, 0)::DECIMAL(11, 2) AS delta,
       coalesce(pct_change, 0) AS pct_change,
       CASE WHEN pct_change <= -5 THEN 'price_drop' WHEN pct_change >= 10 THEN 'price_increase' END AS price_alert,
       CASE WHEN was_in_stock AND NOT in_stock THEN 'out_of_stock'
            WHEN in_stock AND NOT was_in_stock THEN 'back_in_stock' END AS stock_alert
FROM (
    @observation_pairs
)
