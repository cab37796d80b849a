SELECT id, product_id, competitor_id, scraped_at, price,
       lag(price) OVER series AS previous_price, price - lag(price) OVER series AS price_diff
FROM price_history
WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at NULLS FIRST, id)
