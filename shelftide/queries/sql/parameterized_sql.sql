SELECT category_name, shop.name AS competitor_name, count(*) AS offer_count,
       min(current_best_price) AS lowest_price, max(current_best_price) AS highest_price
FROM (
    @product_summary
) JOIN competitors shop ON shop.id = competitor_id
WHERE in_stock AND current_best_price >= 20 AND category_name IN ('Audio Gear', 'Children''S Footwear')
GROUP BY ALL
