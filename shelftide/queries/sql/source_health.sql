WITH logged AS (
    SELECT *, max(started_at) FILTER (status = 'completed') OVER (PARTITION BY competitor_id) AS success
    FROM scrape_runs
)
SELECT c.id AS competitor_id, c.name AS competitor_name, count(r.id) AS runs,
       count(*) FILTER (status = 'failed') AS failed_runs,
       count(*) FILTER (status = 'running') AS open_runs,
       avg(epoch(completed_at - started_at)) FILTER (status = 'completed') AS avg_seconds,
       max(success) AS last_success_at,
       count(*) FILTER (status = 'failed' AND (success IS NULL OR started_at > success)) AS failures_since_success,
       (SELECT count(DISTINCT product_id) FROM price_history h
        WHERE h.competitor_id = c.id AND scraped_at IS NOT NULL) AS tracked_products,
       (SELECT count(*) FROM (SELECT 1 FROM price_history h WHERE h.competitor_id = c.id
                              GROUP BY product_id HAVING max(scraped_at) < '2024-03-25')) AS stale_products
FROM competitors c LEFT JOIN logged r ON r.competitor_id = c.id
GROUP BY c.id, c.name
