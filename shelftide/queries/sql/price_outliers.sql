WITH medians AS (
    SELECT product_id, median(price::DECIMAL(12, 3)) AS middle
    FROM price_history
    GROUP BY product_id
    HAVING count(*) > 10 AND middle > 0
)
SELECT id, product_id, competitor_id, scraped_at, price, middle::DOUBLE AS median_price,
       if(price > middle, 'high', 'low') AS direction
FROM price_history JOIN medians USING (product_id)
WHERE price >= 5 * middle OR 5 * price <= middle
