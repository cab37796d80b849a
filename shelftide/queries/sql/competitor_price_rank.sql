SELECT product_id, competitor_id, price, dense_rank() OVER (PARTITION BY product_id ORDER BY price)::INT AS price_rank
FROM (
    FROM price_history
    QUALIFY row_number() OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at DESC NULLS LAST, id DESC) = 1
)
