-- The rows of the relation "arrivals" that are newer than all that came before them in their series.
FROM arrivals
QUALIFY scraped_at > coalesce(
    max(scraped_at) OVER (PARTITION BY product_id, competitor_id ORDER BY ingest_seq NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    '-infinity')
