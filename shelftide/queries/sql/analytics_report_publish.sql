SELECT 'price_changes' AS report, count(*) AS row_count, count(DISTINCT product_id) AS product_count FROM (
    @price_changes
)
UNION ALL
SELECT 'next_price', count(*), count(DISTINCT product_id) FROM (
    @next_price
)
UNION ALL
SELECT 'competitor_price_rank', count(*), count(DISTINCT product_id) FROM (
    @competitor_price_rank
)
UNION ALL
SELECT 'top_price_drops', count(*), count(DISTINCT product_id) FROM (
    @top_price_drops
)
UNION ALL
SELECT 'price_quartiles', count(*), count(DISTINCT product_id) FROM (
    @price_quartiles
)
UNION ALL
SELECT 'rolling_price_averages', count(*), count(DISTINCT product_id) FROM (
    @rolling_price_averages
)
UNION ALL
SELECT 'out_of_stock_streaks', count(*), count(DISTINCT product_id) FROM (
    @out_of_stock_streaks
)
UNION ALL
SELECT 'daily_avg_price', count(*), count(DISTINCT product_id) FROM (
    @daily_avg_price
)
UNION ALL
SELECT 'weekly_avg_price', count(*), count(DISTINCT product_id) FROM (
    @weekly_avg_price
)
UNION ALL
SELECT 'price_gap', count(*), count(DISTINCT product_id) FROM (
    @price_gap
)
UNION ALL
SELECT 'most_volatile_products', count(*), count(DISTINCT product_id) FROM (
    @most_volatile_products
)
UNION ALL
SELECT 'daily_price_timeline', count(*), count(DISTINCT product_id) FROM (
    @daily_price_timeline
)
UNION ALL
SELECT 'latest_prices', count(*), count(DISTINCT product_id) FROM (
    @latest_prices
)
UNION ALL
SELECT 'product_summary', count(*), count(DISTINCT product_id) FROM (
    @product_summary
)
