SELECT row_number() OVER (ORDER BY price_diff, product_id, competitor_id, scraped_at NULLS FIRST, id)::INT AS drop_rank,
       product_id, competitor_id, scraped_at, price_diff AS drop_amount
FROM (
    @price_changes
)
WHERE price_diff < 0
QUALIFY drop_rank <= 10
