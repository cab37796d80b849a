SELECT id, product_id, competitor_id, scraped_at, price,
       avg(price) OVER (series ROWS 6 PRECEDING) AS rolling_7d_avg,
       avg(price) OVER (series ROWS 29 PRECEDING) AS rolling_30d_avg
FROM price_history
WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at NULLS FIRST, id)
