SELECT product_id, stddev_pop(price) AS price_volatility, count(*) AS observation_count
FROM price_history
GROUP BY product_id
HAVING count(*) > 10
ORDER BY price_volatility DESC, product_id
LIMIT 10
