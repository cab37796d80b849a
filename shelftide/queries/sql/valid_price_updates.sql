FROM (
    @complete_price_updates
)
WHERE product_id IN (SELECT id FROM products) AND competitor_id IN (SELECT id FROM competitors)
