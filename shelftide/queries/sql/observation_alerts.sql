-- The alerts that the relation "observations" raises.
WITH pairs AS (
    @observation_pairs
)
SELECT product_id, competitor_id, scraped_at AS created_at,
       if(pct_change < 0, 'price_drop', 'price_increase') AS alert_type,
       old_price, price AS new_price, pct_change
FROM pairs
WHERE pct_change <= -5 OR pct_change >= 10
UNION ALL
SELECT product_id, competitor_id, scraped_at, if(in_stock, 'back_in_stock', 'out_of_stock'), old_price, price, 0
FROM pairs
WHERE was_in_stock <> in_stock
