SELECT first(id ORDER BY scraped_at NULLS FIRST, id) AS first_id, product_id, competitor_id,
       min(scraped_at) AS status_started_at, max(scraped_at) AS status_ended_at, count(*) AS consecutive_events
FROM (
    SELECT *, count(*) FILTER (in_stock IS NOT FALSE) OVER series AS breaks
    FROM price_history
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at NULLS FIRST, id)
)
WHERE NOT in_stock
GROUP BY product_id, competitor_id, breaks
