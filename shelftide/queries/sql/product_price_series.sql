SELECT competitor_name, row_number() OVER (PARTITION BY competitor_name ORDER BY scraped_at NULLS LAST, id) AS point_no,
       product_id, scraped_at, price
FROM (
    @named_observations
)
WHERE product_id = (SELECT min(id) FROM products WHERE name = 'Velmora Quiet Steel Headphones QX-700')
