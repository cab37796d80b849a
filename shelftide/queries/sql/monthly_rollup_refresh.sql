WITH upserted AS (
    @price_upsert
), deleted AS (
    @delete_cascade
), merged AS (
    SELECT id, product_id, competitor_id, scraped_at, price FROM price_history ANTI JOIN upserted ON id = stored_id
    UNION ALL
    SELECT stored_id, product_id, competitor_id, scraped_at, price FROM upserted
), states AS (
    SELECT false AS is_final, id, product_id, competitor_id, scraped_at, price FROM price_history
    UNION ALL
    SELECT true, * FROM merged
    WHERE product_id NOT IN (SELECT id FROM deleted WHERE table_name = 'products')
      AND competitor_id NOT IN (SELECT id FROM deleted WHERE table_name = 'competitors')
), rollups AS (
    SELECT is_final, product_id, competitor_id, date_trunc('month', scraped_at)::DATE AS month_start,
           {'count': count(*), 'sum': sum(price), 'low': min(price), 'high': max(price),
            'close': last(price ORDER BY scraped_at, id)} AS figures
    FROM states GROUP BY ALL
), paired AS (
    SELECT product_id, competitor_id, month_start,
           any_value(figures) FILTER (NOT is_final) AS was, any_value(figures) FILTER (is_final) AS now
    FROM rollups GROUP BY ALL
)
SELECT product_id, competitor_id, month_start, coalesce(now.count, 0) AS observation_count,
       now.sum::DECIMAL(20, 2) AS price_sum, now.low AS lowest_price, now.high AS highest_price,
       now.close AS closing_price,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' WHEN was = now THEN 'same' ELSE 'changed'
       END AS change
FROM paired
