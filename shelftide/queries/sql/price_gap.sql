SELECT product_id, min(price) AS lowest_price, max(price) AS highest_price, max(price) - min(price) AS absolute_gap,
       (max(price) - min(price))::DOUBLE / nullif(min(price), 0)::DOUBLE * 100 AS percentage_gap
FROM price_history
GROUP BY product_id
