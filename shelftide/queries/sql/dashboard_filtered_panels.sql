WITH chosen_products AS (
    FROM products
    WHERE category_id IN (SELECT id FROM categories WHERE name IN ('Audio Gear', 'Kitchen Tools', 'Café Supplies'))
), chosen_prices AS (
    FROM price_history
    WHERE product_id IN (SELECT id FROM chosen_products)
      AND competitor_id IN (SELECT id FROM competitors WHERE name IN ('Norvexa', 'Brimlow Mart', 'Ølvanta'))
)
FROM (
    WITH products AS (FROM chosen_products), price_history AS (FROM chosen_prices)
    SELECT 'product_price_series' AS panel, competitor_name AS label, point_no AS position, product_id,
           price::DOUBLE AS price, NULL::BIGINT AS item_count
    FROM (
        @product_price_series
    )
    UNION ALL
    SELECT 'price_histogram', NULL, bin, NULL, bin_start, observation_count FROM (
        @price_histogram
    )
    UNION ALL
    SELECT 'category_distribution', category, position, NULL, NULL, product_count FROM (
        @category_distribution
    )
    UNION ALL
    SELECT 'competitor_comparison', competitor_name, position, product_id, price, NULL FROM (
        @competitor_comparison
    )
    UNION ALL
    SELECT 'product_explorer', name, NULL, id, NULL, NULL FROM (
        @product_explorer
    )
)
