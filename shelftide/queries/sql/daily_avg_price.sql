SELECT product_id, scraped_at::DATE AS scrape_date, avg(price) AS avg_price, count(*) AS observation_count
FROM price_history
GROUP BY ALL
