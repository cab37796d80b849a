SELECT product_id, competitor_id, price, currency, in_stock, scraped_at
FROM price_history
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY product_id, competitor_id)
