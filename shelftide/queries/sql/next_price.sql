SELECT id, product_id, competitor_id, scraped_at, price, lead(price) OVER series AS next_price
FROM price_history
WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at NULLS FIRST, id)
