SELECT product_id, scraped_at::DATE AS scrape_date, count(*) AS observation_count, avg(price) AS avg_price,
       min(price) AS lowest_price, max(price) AS highest_price
FROM (
    @stream_dedupe_prices
)
GROUP BY ALL
