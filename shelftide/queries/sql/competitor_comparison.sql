SELECT *, row_number() OVER (ORDER BY price, product_id, competitor_name) AS position
FROM (
    SELECT product_id, competitor_name, product_name,
           last(o.price ORDER BY o.scraped_at NULLS LAST, id) AS price,
           last(o.in_stock ORDER BY o.scraped_at NULLS LAST, id) FILTER (o.in_stock IS NOT NULL) AS in_stock,
           max(o.scraped_at) AS scraped_at
    FROM (
        @named_observations
    ) o
    GROUP BY product_id, competitor_name, product_name
)
