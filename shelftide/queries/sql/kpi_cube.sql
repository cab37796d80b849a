SELECT ['both', 'category', 'competitor', 'total'][grouping(category, competitor_name) + 1] AS level,
       category AS category_name, competitor_name, count(*) AS observation_count,
       count(DISTINCT product_id) AS priced_products, avg(price) AS avg_price
FROM (
    @named_observations
)
GROUP BY CUBE (category, competitor_name)
HAVING count(*) > 0
