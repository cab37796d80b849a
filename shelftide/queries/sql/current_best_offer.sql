SELECT product_id, first(competitor_id ORDER BY price, competitor_id) AS best_competitor_id, min(price) AS best_price,
       list(price ORDER BY price)[2] AS runner_up_price, max(price) AS highest_price, count(*) AS offer_count
FROM (
    @latest_prices
)
WHERE in_stock AND price > 0
GROUP BY product_id
