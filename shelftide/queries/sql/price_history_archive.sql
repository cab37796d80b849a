SELECT product_id, competitor_id, count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows,
       min(scraped_at) FILTER (NOT moves) AS oldest_kept_at, max(scraped_at) FILTER (moves) AS newest_archived_at
FROM (
    SELECT *, is_old AND row_number() OVER (
                  PARTITION BY product_id, competitor_id, is_old ORDER BY scraped_at DESC, id DESC
              ) > 1 AS moves
    FROM (SELECT *, coalesce(scraped_at < '2024-01-01', false) AS is_old FROM price_history)
)
GROUP BY product_id, competitor_id
