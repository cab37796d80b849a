SELECT competitor_id, scrape_date, count(*) AS products_compared, 100 * avg(own / market) AS price_index
FROM (
    SELECT competitor_id, scraped_at::DATE AS scrape_date, avg(price) AS own, avg(avg(price)) OVER sellers AS market
    FROM price_history
    WHERE scraped_at IS NOT NULL AND price > 0
    GROUP BY product_id, competitor_id, scrape_date
    WINDOW sellers AS (PARTITION BY product_id, scrape_date)
    QUALIFY count(*) OVER sellers > 1
)
GROUP BY ALL
