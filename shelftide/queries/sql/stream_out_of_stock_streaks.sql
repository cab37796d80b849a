WITH arrivals AS (
    @complete_price_updates
), marked AS (
    SELECT *, count(*) FILTER (in_stock) OVER series AS breaks, lead(scraped_at) OVER series AS next_at
    FROM (
        @accepted_arrivals
    )
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at)
)
SELECT product_id, competitor_id, min(scraped_at) AS status_started_at, max(scraped_at) AS status_ended_at,
       count(*) AS consecutive_events, last(next_at ORDER BY scraped_at) AS restocked_at
FROM marked
WHERE NOT in_stock
GROUP BY product_id, competitor_id, breaks
